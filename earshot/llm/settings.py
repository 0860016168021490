"""Production settings and input helpers shared by the corpus queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.mixing import MixConfig
from earshot.llm.quality import QualityModel, fit_quality_model
from earshot.llm.url_filter import UrlRule
from earshot.operators.ordered import with_row_number
from earshot.storage.workspace import stage

MIN_QUALITY = 0.5
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MIX_CONFIG = MixConfig(budget=1.5, max_copies=2)
WEIGHT_CYCLE = (3, 1, 2)
NUM_SHARDS = 24
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out to evaluate the quality model."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_quality_model_from_tables(
    spark: SparkSession, data_dir: str
) -> QualityModel | None:
    """Train the quality model on the stored documents and labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign `WEIGHT_CYCLE` round-robin to the distinct sources in code point order, nulls last."""
    sources = stage(
        docs.select("source").distinct().withColumn("is_null", F.isnull("source"))
    )
    weight_index = ((F.col("rank") - 1) % len(WEIGHT_CYCLE)).cast("int")
    ranked = with_row_number(sources, "rank", [], ["is_null", "source"])
    return ranked.select(
        "source", F.lit(list(WEIGHT_CYCLE))[weight_index].alias("weight")
    )
