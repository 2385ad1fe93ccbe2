"""MLlib models for missing value imputation and anomaly detection.

Each model splits its rows into ``train``, ``test`` and ``unlabelled``, fits on the training set, is evaluated on the
test set, and generates predictions for all rows.
"""
