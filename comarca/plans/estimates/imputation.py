"""Impute missing values in the registers.

Every fifth row of each file is held out from training, so the output can be used to evaluate the
estimates on unseen data.
"""

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    max_by,
    nullifzero,
    regexp_extract_all,
    signum,
    sqrt,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from comarca.conventions import LEVEL_FLAGS
from comarca.functions.cells import as_number, is_set, mark_missing
from comarca.functions.text import fold_accents, leading_words
from comarca.operators.joins import lookup_join
from comarca.operators.quantiles import group_quantiles
from comarca.plans.cleaning.schools import filter_mainstream
from comarca.sources.schemas import ROW_ID
from comarca.storage import materialize

HOLDOUT_MODULUS = 5

# Categorical predictors of centre capacity, each mapped to its shrinkage constant: the number of
# training rows at which a category's effect gets a weight of 0.5.
CAPACITY_FACTORS = {"kind": 1, "province": 100}

# Grouping keys for hierarchical smoothing, from coarsest to finest. Each grouping uses the previous
# one as a prior, weighted as PRIOR_ROWS training rows.
SCHOOL_CONTEXTS = (
    ("first_word",),
    ("first_words",),
    ("first_words", "sector", "setting"),
)
PRIOR_ROWS = 10

# A word in a name is used only if its effect exceeds this many standard errors.
WORD_SIGNIFICANCE = 2.5


def impute_capacity(centre_rows: DataFrame) -> DataFrame:
    """Estimate each centre's capacity from the words in its name and its province.

    Uses a median polish of log capacity, fitting each factor to the residuals of the previous ones:
    first the kind (the first word of the name), then the province, then the word with the strongest
    effect anywhere in the name. Medians make the estimates robust to outliers.
    """
    capacity = as_number(col("capacity"))
    centres = materialize(
        centre_rows.select(
            *ROW_ID,
            when(capacity >= 1, capacity).alias("known_capacity"),
            _is_held_out(),
            _normalised_leading_words("centre_name", 1).alias("kind"),
            mark_missing(col("province")).alias("province"),
            _distinct_words("centre_name"),
        )
    )
    residual = when(~col("held_out"), log("known_capacity") - col("fit"))

    def compute_median_residuals(df: DataFrame, *keys: str) -> DataFrame:
        residuals = df.withColumn("residual", residual)
        return group_quantiles(residuals, keys, "residual", {"median": 0.5})

    intercept = compute_median_residuals(centres.withColumn("fit", lit(0.0))).first()[
        "median"
    ]
    fitted = centres.withColumn("fit", lit(intercept).cast("double"))
    for factor, shrinkage in CAPACITY_FACTORS.items():
        weight = col("observations") / (col("observations") + shrinkage)
        effect = (col("median") * weight).alias("effect")
        effects = compute_median_residuals(fitted, factor).select(factor, effect)
        fitted = (
            lookup_join(fitted, effects, [factor])
            .withColumn("fit", col("fit") + zeroifnull("effect"))
            .drop("effect")
        )
    fitted = materialize(fitted.withColumn("residual", residual))
    estimate = exp(col("fit") + zeroifnull("effect")).alias("estimate")
    with_word_effects = fitted.join(_compute_word_effects(fitted), list(ROW_ID), "left")
    return with_word_effects.select(*ROW_ID, "known_capacity", "held_out", estimate)


def _compute_word_effects(fitted: DataFrame) -> DataFrame:
    """Return each row's strongest significant word ``effect`` on the ``residual``."""
    abs_residuals = fitted.select(F.abs("residual").alias("miss"))
    mad = (
        group_quantiles(abs_residuals, [], "miss", {"median": 0.5}).first()["median"]
        or 0.0
    )
    # For normal errors, the standard error of a median is 1.86 * MAD / sqrt(n), where MAD is the
    # median absolute deviation.
    threshold = WORD_SIGNIFICANCE * 1.86 * mad / sqrt("observations")
    tokens = fitted.select(*ROW_ID, "residual", explode("words").alias("word"))
    effects = (
        group_quantiles(tokens, ["word"], "residual", {"median": 0.5})
        .where((col("observations") > 2) & (F.abs("median") > threshold))
        .select("word", (col("median") - threshold**2 / col("median")).alias("effect"))
    )
    strongest_effect = max_by("effect", struct(F.abs("effect"), "word")).alias("effect")
    return (
        lookup_join(tokens, effects, ["word"], "inner")
        .groupBy(*ROW_ID)
        .agg(strongest_effect)
    )


def predict_lowest_level(school_rows: DataFrame) -> DataFrame:
    """Predict the lowest level of each mainstream school row from its name, sector and setting.

    A level's base probability is its frequency among schools with the same features. Rare feature
    combinations are smoothed towards coarser groups, and unseen ones back off to them entirely.
    Each word in the name then scales the probability by its lift: how often the word occurs with
    that level relative to the expected count.
    """
    lowest_level = coalesce(
        *(when(is_set(col(flag)), n) for flag, n in LEVEL_FLAGS.items())
    )
    schools = materialize(
        filter_mainstream(school_rows).select(
            *ROW_ID,
            lowest_level.cast("bigint").alias("known_level"),
            _is_held_out(),
            _normalised_leading_words("school_name", 2).alias("first_words"),
            *(
                mark_missing(col(column)).alias(column)
                for column in ("sector", "setting")
            ),
            _distinct_words("school_name"),
        )
    )
    feature_cols = SCHOOL_CONTEXTS[-1]
    training_label = when(~col("held_out"), col("known_level"))
    counts = (
        count_if(training_label == n).alias(flag) for flag, n in LEVEL_FLAGS.items()
    )
    probs = _estimate_level_probabilities(
        materialize(schools.groupBy(*feature_cols).agg(*counts))
    )
    scored = lookup_join(schools, probs, feature_cols).withColumn(
        "trained_level", training_label
    )
    scored = materialize(scored.drop(*feature_cols))

    scores = [col(flag) * exp(zeroifnull(f"{flag}_lift")) for flag in LEVEL_FLAGS]
    prediction = array_position(array(*scores), nullifzero(greatest(*scores)))
    return scored.join(_compute_word_log_lifts(scored), list(ROW_ID), "left").select(
        *ROW_ID, "known_level", "held_out", prediction.alias("predicted_level")
    )


def _compute_word_log_lifts(scored: DataFrame) -> DataFrame:
    """Sum the log lifts of each row's words, with one output column per level."""

    def compute_log_lift(flag: str, level: int) -> Column:
        expected = F.sum(flag) + 1
        residual = count_if(col("trained_level") == level) + 1 - expected
        thresholded = greatest(
            F.abs(residual) - WORD_SIGNIFICANCE * sqrt(expected), lit(0)
        )
        return log1p(signum(residual) * thresholded / expected).alias(f"{flag}_lift")

    tokens = scored.withColumn("word", explode("words"))
    training_tokens = tokens.where(isnotnull("trained_level"))
    lifts = training_tokens.groupBy("word").agg(
        *starmap(compute_log_lift, LEVEL_FLAGS.items())
    )
    lift_cols = lifts.columns[1:]
    significant_lifts = lifts.where(greatest(*map(F.abs, lift_cols)) > 0)
    matched = lookup_join(
        tokens.select(*ROW_ID, "word"), significant_lifts, ["word"], "inner"
    )
    return matched.groupBy(*ROW_ID).agg(
        *(F.sum(name).alias(name) for name in lift_cols)
    )


def _estimate_level_probabilities(counts: DataFrame) -> DataFrame:
    """Estimate smoothed level probabilities per feature combination from training counts."""
    counts = counts.withColumn("first_word", substring_index("first_words", " ", 1))
    sums = [zeroifnull(F.sum(flag)) for flag in LEVEL_FLAGS]
    totals = counts.agg(*sums).first()
    probs = counts.withColumns(
        {
            flag: lit(count / (sum(totals) or 1))
            for flag, count in zip(LEVEL_FLAGS, totals)
        }
    )
    smoothed = {
        flag: (col("seen")[index] + PRIOR_ROWS * col(flag)) / (col("rows") + PRIOR_ROWS)
        for index, flag in enumerate(LEVEL_FLAGS)
    }
    for keys in SCHOOL_CONTEXTS:
        observed = counts.groupBy(*keys).agg(
            array(*sums).alias("seen"), sum(sums).alias("rows")
        )
        probs = (
            lookup_join(probs, observed, keys)
            .withColumns(smoothed)
            .drop("seen", "rows")
        )
    return probs.select(*SCHOOL_CONTEXTS[-1], *LEVEL_FLAGS)


def _is_held_out() -> Column:
    return (col("row_no") % HOLDOUT_MODULUS == 0).alias("held_out")


def _normalised_leading_words(column: str, num_words: int) -> Column:
    return fold_accents(leading_words(mark_missing(col(column)), num_words))


def _distinct_words(column: str) -> Column:
    words = regexp_extract_all(fold_accents(col(column)), lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(words).alias("words")
