"""Main text extraction from HTML: score DOM nodes with gradient-boosted trees, then select the best subtree."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.llm.batches import make_text_udf, slice_by_bytes
from tickerloom.llm.documents import bounded_sample
from tickerloom.llm.page_layouts import generate_synthetic_pages
from tickerloom.llm.page_tree import PageTrees
from tickerloom.runtime.scratch import scratch_path
from tickerloom.runtime.session import create_small_df

_TRAINING_TASKS = 4


@dataclass(frozen=True)
class NodeScorer:
    """Gradient-boosted trees flattened into node arrays, so a page can be scored in the task that parses it."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds that each node contains main text, given one row of features per node."""
        node_idx = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.features[node_idx], axis=1)
                > self.thresholds[node_idx]
            )
            node_idx = self.children[goes_right.view(np.int8), node_idx]
        return 2 * self.values[node_idx].sum(axis=1)


def build_training_pages(
    pages: DataFrame, max_sampled: int = 200, n_synthetic: int = 1000
) -> DataFrame:
    """Build training examples of ``html`` and main ``text`` for an unlabelled crawl.

    Samples up to ``max_sampled`` pages, keeps those whose markup clearly identifies the article, and adds
    ``n_synthetic`` synthetic pages.
    """

    def label_from_markup(htmls: pa.Array) -> pa.Array:
        trees = PageTrees(htmls.to_pylist())
        return pa.array(trees.main_texts(trees.marked_articles()))

    sampled = bounded_sample(pages.select("html"), max_sampled).withColumn(
        "text", make_text_udf(label_from_markup, "string")("html")
    )
    synthetic = create_small_df(
        pages.sparkSession,
        generate_synthetic_pages(n_synthetic),
        StructType.fromDDL("html string, text string"),
    )
    return sampled.filter(F.col("text") != "").union(synthetic)


def train_extractor(
    examples: DataFrame, max_examples: int = 2000, n_trees: int = 20, max_depth: int = 7
) -> NodeScorer:
    """Train a node scorer on up to ``max_examples`` rows of ``html`` and main ``text`` (one line per block)."""

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["html"]):
                parsed = PageTrees(batch["html"][rows].to_pylist())
                labels = parsed.holding(batch["text"][rows].to_pylist()).astype(float)
                yield pa.record_batch(
                    {"features": pa.array(list(parsed.features())), "label": labels}
                )

    # The sample has a deterministic order and is partitioned round-robin, so the fit does not depend on the cluster.
    sample = bounded_sample(examples.select("html", "text"), max_examples).repartition(
        _TRAINING_TASKS
    )
    nodes = sample.mapInArrow(label_nodes, "features array<double>, label double")
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.4, minInstancesPerNode=5, seed=0
    )
    model = classifier.fit(nodes.withColumn("features", array_to_vector("features")))
    return _to_node_scorer(examples.sparkSession, model)


def extract_main_text(pages: DataFrame, scorer: NodeScorer) -> DataFrame:
    """Add the main ``text`` extracted from each page's ``html``, and ``n_chars``, its length in code points.

    The main text is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles or
    reader comments. Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with newlines in document order. A ``<br>`` ends a block.

    Null, empty and boilerplate-only pages produce empty text. Malformed markup is repaired, unterminated tags and
    comments are dropped, and pages are never truncated by length or depth. Nodes with zero log odds are dropped.
    Rows are processed independently, so ids and duplicates have no effect. Empty input produces empty output, and
    other columns pass through.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        trees = PageTrees(htmls.to_pylist())
        log_odds = scorer.log_odds(trees.features()) * trees.votes()
        return pa.array(trees.main_texts(select_content_nodes(trees.parents, log_odds)))

    return pages.withColumn(
        "text", make_text_udf(extract, "string")("html")
    ).withColumn("n_chars", F.length("text").cast("long"))


def select_content_nodes(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node set that includes each member's parent and, for non-leaves, a child.

    Parents must precede their children, and a root is its own parent. A bottom-up pass computes each subtree's maximum
    gain given that its root is selected, then a top-down pass selects the subtrees with positive gain.
    """
    parents = parents.tolist()
    gains = log_odds.tolist()
    best_child: list[int | None] = [None] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] is not None:
            gains[node] += min(gains[best_child[node]], 0)
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0)
            if best_child[parent] is None or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node
    selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        selected[node] = selected[parent] and (
            selected[node] or best_child[parent] == node
        )
    return np.array(selected)


def _to_node_scorer(spark: SparkSession, model: GBTClassificationModel) -> NodeScorer:
    """Build a scorer from the Parquet data that MLlib saves for the model. Each leaf becomes its own child."""
    path = scratch_path(spark, "trees")
    model.save(path)
    threshold = F.get("split.leftCategoriesOrThreshold", 0)
    model_data = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = model_data.select(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        threshold,
        "prediction",
    )
    *int_columns, thresholds, predictions = np.array(sorted(nodes.collect()), float).T
    tree_ids, node_ids, left, right, feature_idx = np.array(int_columns, int)
    roots = np.flatnonzero(node_ids == 0)
    children = np.where(left < 0, node_ids, (left, right)) + roots[tree_ids]
    values = predictions * np.array(model.treeWeights)[tree_ids]
    return NodeScorer(
        roots,
        np.maximum(feature_idx, 0),
        thresholds,
        children,
        values,
        model.getMaxDepth(),
    )
