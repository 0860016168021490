"""Skip classifier training, tuning, evaluation and scoring, plus listener segmentation."""
