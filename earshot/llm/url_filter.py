"""Allowing or blocking URLs: by explicit rules where one fits, and by a learned model elsewhere.

The model is a logistic regression on hashed character n-grams of host and path, so it recognises
telling fragments in hosts that it has never seen. Judging shuffles nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.corpus import char_ngrams, packed, unpack_rows
from earshot.llm.urls import url_host, url_path
from earshot.storage.workspace import new_staging_path, stage_with_metrics

NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """Fits URLs on a lower-case `host` or any subdomain of it whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(
            self.path
        )


def fit_url_model(
    labelled: DataFrame, hash_bits: int = 16, penalty: float = 0.001
) -> LogisticRegressionModel | None:
    """Learn from a table of `url` and Boolean `blocked`, giving both classes the same weight.

    Rows with a null in either column are ignored, and repeated rows count each time. Without an
    example of each class there is nothing to learn, and the result is None.
    """
    examples, counts = stage_with_metrics(
        labelled.dropna(subset=["url", "blocked"]).select(
            url_host().alias("host"),
            url_path().alias("path"),
            F.col("blocked").cast("int"),
        ),
        rows=F.count("*"),
        blocked=F.count_if(F.col("blocked") == 1),
    )
    if counts["blocked"] in (0, counts["rows"]):
        return None
    weight = F.abs(F.col("blocked") - counts["blocked"] / counts["rows"])
    learner = LogisticRegression(
        labelCol="blocked",
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        tol=1e-4,
    )
    model = learner.fit(
        _add_ngram_features(examples.withColumn("weight", weight), 2**hash_bits)
    )
    # A fresh model refers to its training rows and their session, which cannot be sent to tasks.
    model.save(folder := new_staging_path(labelled.sparkSession, "url-model"))
    return LogisticRegressionModel.load(folder)


def classify_urls(
    rows: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the model's `block_score` for each row's `url`.

    The longest rule that fits decides, and of equally long ones the first. Without one, `rule` is
    null and a score from `threshold` up blocks. Without a model every score is 0. A null URL, or
    one without `://`, has an empty host and path and is judged like any other. URLs of any length
    are read whole. Every row comes back, repeated ones too, with all its columns but those
    replaced; no rows give none.
    """
    parts = packed(rows, host=url_host(), path=url_path())
    host = F.col("host")
    path = F.col("path")
    score = F.lit(0.0)
    if model is not None:
        parts = model.transform(_add_ngram_features(parts, model.numFeatures))
        score = vector_to_array("probability")[1]
    by_length = sorted(rules, key=lambda rule: -len(rule.name))
    names = [F.when(rule.fits(host, path), rule.name) for rule in by_length]
    verdicts = [F.when(rule.fits(host, path), rule.verdict) for rule in by_length]
    learned = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return unpack_rows(
        parts.withColumn("score", score),
        host=host,
        path=path,
        rule=F.coalesce(*names, F.lit(None).cast("string")),
        verdict=F.coalesce(*verdicts, learned),
        block_score=F.col("score"),
    )


def _add_ngram_features(parts: DataFrame, size: int) -> DataFrame:
    def grams(part: str) -> Column:
        bounded = F.concat(F.lit("^"), F.lower(part), F.lit("$"))
        found = F.concat(*[char_ngrams(bounded, length) for length in NGRAM_LENGTHS])
        return F.transform(found, lambda gram: F.concat(F.lit(part), gram))

    hashing = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=size, binary=True
    )
    return hashing.transform(
        parts.withColumn("grams", F.concat(grams("host"), grams("path")))
    )
