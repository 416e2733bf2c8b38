"""Gradient-boosted trees that score candidate spans, compiled to a single SQL expression."""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.documents import sanitized_text
from tallymill.llm.privacy.candidates import generate_candidates
from tallymill.llm.workspace import workspace

_CALIBRATION_MODULUS = 4
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class SpanModel:
    """A span classifier whose ``margin`` is a SQL expression over ``candidate.features``.

    For kinds without a threshold, only ``certain`` candidates are accepted.
    """

    margin: str
    thresholds: dict[str, float]

    def accepts(self) -> str:
        """Return a SQL predicate: ``candidate`` is ``certain`` or meets its kind's threshold."""
        when_clauses = "".join(
            f" WHEN '{kind}' THEN {threshold!r}D"
            for kind, threshold in self.thresholds.items()
        )
        meets_threshold = (
            f"{self.margin} >= CASE candidate.kind{when_clauses} END"
            if when_clauses
            else "false"
        )
        return f"candidate.certain OR {meets_threshold}"


def fit_span_model(
    annotated_df: DataFrame,
    num_trees: int = 12,
    max_depth: int = 5,
    false_negative_cost: float = 2.0,
    max_candidates: int = 200_000,
) -> SpanModel:
    """Fit a span classifier on rows of ``text`` and ground-truth ``spans`` (kind, start, end).

    Candidates not marked ``certain`` are labeled positive if they exactly match a ground-truth
    span. Up to ``max_candidates`` are sampled by hash, and those from about a quarter of the texts
    are held out. The holdout set calibrates each kind's threshold to minimize cost, where a missed
    span costs ``false_negative_cost`` and a false positive costs 1.
    """
    candidates_df = annotated_df.select(
        "spans",
        F.xxhash64("text").alias("draw"),
        F.explode(generate_candidates(sanitized_text())).alias("candidate"),
    )
    candidate = F.col("candidate")
    is_positive = F.exists(
        "spans",
        lambda span: (span["kind"] == candidate["kind"])
        & (span["start"] == candidate["start"])
        & (span["end"] == candidate["end"]),
    )
    labeled_df = candidates_df.filter(~candidate["certain"]).select(
        "draw",
        "candidate",
        F.coalesce(is_positive.cast("double"), F.lit(0.0)).alias("label"),
    )
    is_holdout = F.pmod("draw", _CALIBRATION_MODULUS) == 0
    with workspace(annotated_df.sparkSession) as materialize:
        sample_df = materialize(
            labeled_df.orderBy("draw", "candidate").limit(max_candidates)
        )
        train_df = sample_df.filter(~is_holdout)
        if not (train_count := train_df.count()):
            return SpanModel("0", {})
        features_df = train_df.select(
            "label", array_to_vector(candidate["features"]).alias("features")
        )
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.5, maxBins=64, seed=0
        )
        gbt_model = classifier.fit(
            features_df.coalesce(-(-train_count // _ROWS_PER_TASK))
        )
        margin = " + ".join(
            _tree_to_sql(tree._java_obj.rootNode(), weight)
            for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
        )
        return SpanModel(
            margin,
            _calibrate_thresholds(
                sample_df.filter(is_holdout), margin, false_negative_cost
            ),
        )


def _tree_to_sql(node: JavaObject, weight: float) -> str:
    if not node.numDescendants():
        return f"{node.prediction() * weight:.6f}D"
    split = node.split()
    condition = f"candidate.features[{split.featureIndex()}] <= {split.threshold()!r}D"
    return f"if({condition}, {_tree_to_sql(node.leftChild(), weight)}, {_tree_to_sql(node.rightChild(), weight)})"


def _calibrate_thresholds(
    holdout_df: DataFrame, margin: str, false_negative_cost: float
) -> dict[str, float]:
    """Return the threshold that maximizes gain per kind, set halfway to the next lower margin."""
    scored_df = holdout_df.select(
        "candidate.kind", F.expr(margin).alias("margin"), "label"
    )
    gain = F.sum(F.col("label") * (false_negative_cost + 1) - 1).alias("gain")
    margin_window = Window.partitionBy("kind").orderBy(F.desc("margin"))
    next_margin = F.coalesce(
        F.lead("margin").over(margin_window), F.least("margin", -F.col("margin"))
    )
    gains_df = scored_df.groupBy("kind", "margin").agg(gain)
    thresholds_df = gains_df.select(
        "kind",
        F.sum("gain").over(margin_window).alias("gain"),
        ((F.col("margin") + next_margin) / 2).alias("threshold"),
    )
    best_threshold = F.max(F.struct("gain", "threshold"))["threshold"]
    return dict(
        sorted(
            thresholds_df.filter("gain > 0")
            .groupBy("kind")
            .agg(best_threshold)
            .collect()
        )
    )
