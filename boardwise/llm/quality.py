"""Text quality: a Naive Bayes support vector machine on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from boardwise.llm import nb_svm
from boardwise.llm.features import SIZE, character_ngrams, labelled_features

MAX_LABELLED = 6000


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", max_rows: int = MAX_LABELLED) -> nb_svm.Model:
    """Learn what marks a good text from the labelled documents, at most ``max_rows`` of them.

    Labels other than 0 and 1 are left out. Without labels, or with one class only,
    every text scores alike.
    """
    rows, marks = labelled_features(docs, labels, label_col, id_col, text_col, character_ngrams, max_rows)
    return nb_svm.fit(rows, marks, SIZE)


def quality_score(model: nb_svm.Model, text: Column) -> Column:
    """The probability, from 0 to 1, that a whole text is good. A null text scores as an empty one."""
    @arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([model.probability(f) for f in character_ngrams(batch)], pa.float64())

    return score(text)
