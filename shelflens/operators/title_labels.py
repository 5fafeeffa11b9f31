"""Predict a product's label from the words in its titles and the labels of other products."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelflens.functions.columns import named_columns
from shelflens.functions.text import words
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.ranking import top_n_rows
from shelflens.sources.workspace import materialize

# Aggregate that returns the group's label if all non-null labels match, otherwise null.
UNANIMOUS_LABEL_EXPR = "IF(min(label) = max(label), min(label), NULL)"

_PRODUCT_KEY = ["pool", "product"]
_SHARPNESS = (
    4  # exponent on word purity, so one discriminative word outweighs many weak ones
)


def predict_labels(titles: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a ``predicted`` label from the same pool and a ``confidence`` from 0 to 1 for each product with a title.

    ``titles`` has ``pool``, ``product`` and ``title``; ``labels`` has ``pool``, ``product`` and ``label``.

    Each word in a product's titles votes for the label it co-occurs with most, weighted by its purity
    (how exclusive it is to that label). Predictions are leave-one-out: a product's own label is subtracted
    from the counts before voting, so a mismatch suggests the product is mislabelled. Subtracting one
    count can only promote the runner-up, so only the top two labels per word are needed.
    """
    # Append an empty token to every title as a prior: it votes for the pool's most common label.
    terms = titles.selectExpr(
        *_PRODUCT_KEY, f"explode(array_append({words('title')}, '')) AS word"
    ).distinct()
    product_labels = labels.groupBy(*_PRODUCT_KEY).agg(
        *named_columns(own=UNANIMOUS_LABEL_EXPR, any_label="min(label)")
    )
    terms = materialize(
        terms.join(product_labels.drop("any_label"), _PRODUCT_KEY, "left")
    )

    leave_one_out_expr = "transform(leaders, l -> struct(IF(l.label = own, 1, 0) - l.support AS lack, l.label))"
    purity_expr = "-best.lack / (all_support - IF(own IS NULL, 0, 1) + 1)"
    votes = (
        terms.join(prepare_for_skew_join(_top_labels_per_word(terms)), ["pool", "word"])
        .selectExpr("*", f"array_min({leave_one_out_expr}) AS best")
        .filter("best.lack < 0")
        .groupBy(*_PRODUCT_KEY, "best.label")
        # Scale weights to integers so the sum is deterministic regardless of row order.
        .agg(*named_columns(votes=f"sum(ceil(1e6 * pow({purity_expr}, {_SHARPNESS})))"))
    )
    predictions = votes.groupBy(*_PRODUCT_KEY).agg(
        *named_columns(
            voted="min(struct(-votes, label)).label",
            certainty="max(votes) / (sum(votes) + 1e5)",
        )
    )

    # With no votes, fall back to another product's label. Two candidates per pool ensure that one is a different product.
    fallbacks = top_n_rows(product_labels, ["pool"], "product", 2).groupBy("pool")
    fallbacks = fallbacks.agg(
        *named_columns(spares="collect_list(struct(product, any_label))")
    )
    fallback_expr = (
        "array_min(filter(spares, spare -> spare.product <> product)).any_label"
    )
    return (
        terms.filter("word = ''")
        .join(predictions, _PRODUCT_KEY, "left")
        .join(prepare_for_skew_join(fallbacks), "pool", "left")
        .selectExpr(
            *_PRODUCT_KEY,
            f"coalesce(voted, {fallback_expr}) AS predicted",
            "IF(predicted IS NULL, NULL, coalesce(certainty, 0)) AS confidence",
        )
    )


def _top_labels_per_word(terms: DataFrame) -> DataFrame:
    """Return the number of labelled products and the two most frequent labels for each pool and word."""
    word_key = ["pool", "word"]
    counts = (
        terms.filter("own IS NOT NULL")
        .groupBy(*word_key, *named_columns(label="own"))
        .agg(*named_columns(support="count(*)"))
    )
    top_labels = top_n_rows(counts, word_key, "support DESC, label", 2).groupBy(
        *word_key
    )
    totals = counts.groupBy(*word_key).agg(*named_columns(all_support="sum(support)"))
    return top_labels.agg(
        *named_columns(leaders="collect_list(struct(label, support))")
    ).join(totals, word_key)
