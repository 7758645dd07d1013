"""Text quality classifier: a small neural network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from navledger.llm.arrays import from_lists, to_list_array
from navledger.llm.network import Network, fit_network
from navledger.llm.random_indexing import (
    FEATURE_SCALES,
    N_FEATURES,
    build_context_vectors,
    pool_features,
    build_word_vectors,
)
from navledger.llm.texts import map_texts
from navledger.session import materialize

MAX_EXAMPLES = 50_000
THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Broadcast word vectors (a fixed 16 MiB) and the network that scores the pooled features."""

    vectors: Broadcast
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality.

        Null and empty texts have all-zero features and get the same score. Scores are rounded to
        nine decimal places, beyond which they would depend on how rows are batched.
        """
        vectors, network = self.vectors, self.network

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(pool_features(texts, vectors.value)).round(9)
            )

        return map_texts(text, "double", lambda: score_batch)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train word vectors on all texts and fit the network on those with a ``quality`` label.

    The network is fitted on the driver, using at most ``max_examples`` documents sampled by a hash
    of ``doc_id``. Scores depend only on the text. Null ids and labels other than 0 and 1 are
    ignored, an id with conflicting labels counts as 0, and an id with several texts yields one
    example. With no labels there are no negative examples, and every text scores 1.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(
        build_word_vectors(build_context_vectors(docs))
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            pool_features(texts, vectors.value).ravel(),
            N_FEATURES * np.arange(len(texts) + 1),
        )

    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(materialize(sampled_labels, "picked-labels")), "doc_id")
        .withColumn(
            "features", map_texts("text", "array<float>", lambda: extract_features)
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = from_lists(examples["features"])[0].to_numpy().reshape(-1, N_FEATURES)
    return QualityModel(
        vectors, fit_network(features, examples["quality"].to_numpy(), FEATURE_SCALES)
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose text scores at least ``threshold``, keeping all columns."""
    return docs.filter(model.score("text") >= threshold)
