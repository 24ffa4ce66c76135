"""The enrichment job: raw purchase rows to the enriched and feature tables.

Plan
----
1. Standardize names and read NaN as null (projection).
2. Deduplicate with one hash aggregate over all columns that also counts the
   copies of each row.  This is the only full-width shuffle; its output is
   persisted because both statistics passes and the final projection read it.
3. **Statistics pass 1**, one global aggregate with map-side partials: row
   counts, null ratings, min and max of amount, annual frequency, previous
   purchases and rating, unmapped-label counts.
4. **Exact quantiles**: the rating median and the 0.33 / 0.66 quantiles of the
   value composite, together in a few counting passes (see
   :func:`shopscope.functions.stats.exact_quantiles`).
5. One projection computes all 18 derived columns, with the statistics as
   literals.

Imputing with the median changes neither the median nor the min and max, so
statistics taken before imputation serve every later step.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.defaults import (
    ANNUAL_PURCHASES,
    FEATURE_COLUMNS,
    STATE_CODES,
    TIER_LABELS,
    TIER_PROBS,
)
from shopscope.functions.lookups import lookup
from shopscope.functions.stats import exact_quantiles
from shopscope.operators.cleaning import standardize, with_copy_counts
from shopscope.operators.features import (
    annual_frequency,
    customer_segment,
    normalize,
    value_tier,
    yes_flag,
)

log = logging.getLogger("shopscope.enrich")

# Deduplicated inputs kept cached, newest last.  Older ones are released when
# more runs start; a lazy table over a released input recomputes it from
# lineage, so releasing never changes a result.
MAX_CACHED_RUNS = 3
_cached: deque[DataFrame] = deque()


def cache_bounded(df: DataFrame) -> DataFrame:
    """Persist ``df``, releasing the oldest cached inputs beyond ``MAX_CACHED_RUNS``.

    Spark keys its cache by plan, so runs over the same input share one entry;
    an old run's entry is only released when no newer run uses the same plan.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    context = df.sparkSession.sparkContext
    alive = [c for c in _cached if c.sparkSession.sparkContext is context]  # a stopped session took its data with it
    _cached.clear()
    _cached.extend(alive)
    for i, old in enumerate(_cached):
        if old.sameSemantics(df):
            del _cached[i]
            break
    _cached.append(df)
    while len(_cached) > MAX_CACHED_RUNS:
        _cached.popleft().unpersist()
    return df

RATING = "review_rating"
AMOUNT = "purchase_amount_usd"
PREVIOUS = "previous_purchases"
FREQUENCY = "frequency_of_purchases"


@dataclass
class EnrichmentStats:
    """Whole-table statistics of one enrichment run."""

    rows_before: int
    rows_after: int
    imputed_rows: int
    median_rating: float | None
    ranges: dict[str, tuple[object, object]]
    n_composites: int
    cut_points: tuple[float | None, ...]
    unmapped_locations: int
    unmapped_frequencies: int

    @property
    def duplicates_dropped(self) -> int:
        return self.rows_before - self.rows_after


@dataclass
class Enrichment:
    """Result of :func:`enrich`: lazy tables plus the statistics used."""

    base: DataFrame
    cleaned: DataFrame
    enriched: DataFrame
    stats: EnrichmentStats
    _persisted: list[DataFrame] = field(default_factory=list)

    def features(self) -> DataFrame:
        """The 17-column customer feature table (unvalidated)."""
        return self.enriched.select(*FEATURE_COLUMNS)

    def release(self) -> None:
        """Drop cached intermediate data once all outputs are written."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


def prepare(raw: DataFrame, *, standardized: bool = False, dedupe: bool = True) -> DataFrame:
    """Standardized, deduplicated rows with a ``_copies`` column of multiplicities."""
    df = raw if standardized else standardize(raw)
    if dedupe:
        return with_copy_counts(df)
    return df.withColumn("_copies", F.lit(1).cast("bigint"))


def _scores(ranges: Mapping[str, tuple[object, object]], frequency: Column) -> tuple[Column, Column, Column]:
    """Spend, frequency and tenure of a row, each normalized to its range."""
    return (normalize(F.col(AMOUNT), *ranges[AMOUNT]), normalize(frequency, *ranges[FREQUENCY]), normalize(F.col(PREVIOUS), *ranges[PREVIOUS]))


def value_composite(ranges: Mapping[str, tuple[object, object]], frequency: Column) -> Column:
    """Mean of normalized spend, frequency and tenure, added in that order."""
    spend, freq, tenure = _scores(ranges, frequency)
    return (spend + freq + tenure) / F.lit(3)


@dataclass
class FirstPass:
    """Statistics pass 1 over the deduplicated rows."""

    row: object
    frequency: Column
    state: Column
    ranges: dict[str, tuple[object, object]]

    def composite(self) -> Column:
        return value_composite(self.ranges, self.frequency)

    @property
    def n_composites(self) -> int:
        degenerate = any(lo is None or lo == hi for lo, hi in (self.ranges[k] for k in (AMOUNT, FREQUENCY, PREVIOUS)))
        return 0 if degenerate else int(self.row["n_composite"])

    def profile(self) -> dict[str, tuple[int, float | None, float | None]]:
        """Counts and bounds of the ratings and of the composites, which lie between 0 and 1."""
        return {RATING: (self.row["n0"], *self.ranges[RATING]), "value_composite": (self.n_composites, 0.0, 1.0)}


def first_pass(
    base: DataFrame,
    state_codes: Mapping[str, str] = STATE_CODES,
    frequency_map: Mapping[str, int] = ANNUAL_PURCHASES,
) -> FirstPass:
    """One global aggregate: counts, ranges and unmapped labels."""
    freq = annual_frequency(FREQUENCY, frequency_map)
    state = lookup(F.col("location"), state_codes, "string")
    measured = {RATING: F.col(RATING), AMOUNT: F.col(AMOUNT), FREQUENCY: freq, PREVIOUS: F.col(PREVIOUS)}
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("rows_after"),
        F.sum("_copies").alias("rows_before"),
        F.count_if(F.col(RATING).isNull()).alias("imputed"),
        F.count_if(F.col(AMOUNT).isNotNull() & freq.isNotNull() & F.col(PREVIOUS).isNotNull()).alias("n_composite"),
        F.count_if(state.isNull()).alias("unmapped_loc"),
        F.count_if(freq.isNull()).alias("unmapped_freq"),
    ]
    for i, c in enumerate(measured.values()):
        aggs += [
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
            F.count(c).alias(f"n{i}"),
        ]
    s = base.agg(*aggs).first()
    return FirstPass(
        row=s,
        frequency=freq,
        state=state,
        ranges={k: (s[f"min{i}"], s[f"max{i}"]) for i, k in enumerate(measured)},
    )


def _cleaned(base: DataFrame, median: float | None, state: Column) -> DataFrame:
    """Deduplicated rows with missing ratings filled and marked, and with state codes."""
    rating = F.col(RATING) if median is None else F.coalesce(F.col(RATING), F.lit(median))
    columns = [rating.alias(RATING) if c == RATING else F.col(c) for c in base.columns if c != "_copies"]
    return base.select(*columns, F.col(RATING).isNull().cast("int").alias("review_rating_was_null"), state.alias("state_abbrev"))


def _report_cleaning(dropped: int, imputed: int, median: float | None, unmapped: int) -> None:
    log.info("dropped %d duplicate rows; imputed %d ratings with median %s", dropped, imputed, median)
    if unmapped:
        log.warning("%d locations could not be mapped to state codes", unmapped)


def clean(raw: DataFrame, state_codes: Mapping[str, str] = STATE_CODES) -> DataFrame:
    """The cleaned rows alone: no features are derived, so it also works where value tiers cannot be told apart."""
    base = cache_bounded(prepare(raw))
    state = lookup(F.col("location"), state_codes, "string")
    dropped, imputed, unmapped, *ratings = base.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)), F.count_if(F.col(RATING).isNull()), F.count_if(state.isNull()),
        F.count(RATING), F.min(RATING), F.max(RATING)).first()
    median = exact_quantiles(base, {RATING: F.col(RATING)}, {RATING: [0.5]}, profile={RATING: tuple(ratings)})[RATING][0]
    _report_cleaning(dropped, imputed, median, unmapped)
    return _cleaned(base, median, state)


def value_cut_points(raw: DataFrame, tier_probs: Sequence[float] = TIER_PROBS) -> tuple[int, list[float | None]]:
    """Number of value composites and their exact quantiles, which may be equal."""
    base = cache_bounded(prepare(raw))
    fp = first_pass(base)
    if not fp.n_composites:
        return 0, [None] * len(tier_probs)
    cuts = exact_quantiles(base, {"value_composite": fp.composite()}, {"value_composite": list(tier_probs)}, profile=fp.profile())
    return fp.n_composites, cuts["value_composite"]


def with_features(
    cleaned: DataFrame,
    stats: EnrichmentStats,
    frequency_map: Mapping[str, int] = ANNUAL_PURCHASES,
    tier_labels: Sequence[str] = TIER_LABELS,
) -> DataFrame:
    """``cleaned`` with its derived columns; each row depends only on itself and on ``stats``."""
    freq = annual_frequency(FREQUENCY, frequency_map)
    spend_score, frequency_score, tenure_score = _scores(stats.ranges, freq)
    if stats.n_composites and stats.cut_points[0] is not None:
        tier = value_tier(F.col("value_composite"), stats.cut_points, tier_labels)
    else:
        tier = F.lit(None).cast("string")
    satisfaction = (
        F.lit(0) if stats.median_rating is None else F.when(F.col(RATING) >= F.lit(stats.median_rating), 1).otherwise(0)
    ).cast("int")
    promo = yes_flag("promo_code_used")
    stage1 = cleaned.select(
        "*",
        promo.cast("double").alias("promo_dependency_score"),
        promo.alias("is_promo_dependent"),
        freq.alias("purchase_freq_numeric"),
        (F.col(AMOUNT) * freq).alias("estimated_clv_proxy"),
        value_composite(stats.ranges, freq).alias("value_composite"),
    )
    rating_score = normalize(F.col(RATING), *stats.ranges[RATING])
    stage2 = stage1.select(
        "*",
        tier.alias("value_tier"),
        satisfaction.alias("satisfaction_flag"),
        yes_flag("subscription_status").alias("is_subscriber"),
        tenure_score.alias("tenure_score"),
        spend_score.alias("spend_score"),
        rating_score.alias("satisfaction_score"),
    )
    stage3 = stage2.select(
        "*",
        ((F.col("tenure_score") + F.col("spend_score") + F.col("satisfaction_score")) / F.lit(3)).alias("loyalty_score_value"),
        frequency_score.alias("frequency_score"),
        (F.lit(1) - F.col("is_promo_dependent")).cast("int").alias("promo_independence"),
    )
    return stage3.select(
        "*",
        ((F.col("frequency_score") + F.col("tenure_score") + F.col("promo_independence")) / F.lit(3)).alias("loyalty_score_behavior"),
        customer_segment(F.col("value_tier"), F.col("is_promo_dependent"), tier_labels).alias("customer_segment"),
    )


def enrich(
    raw: DataFrame,
    *,
    standardized: bool = False,
    dedupe: bool = True,
    persist: bool = True,
    materialize: str = "cache",
    state_codes: Mapping[str, str] = STATE_CODES,
    frequency_map: Mapping[str, int] = ANNUAL_PURCHASES,
    tier_probs: Sequence[float] = TIER_PROBS,
    tier_labels: Sequence[str] = TIER_LABELS,
) -> Enrichment:
    """Run the cleaning and feature pipeline over raw purchase rows.

    ``raw`` holds the purchase export with raw or standardized column names
    (``standardized=True`` skips renaming).  ``dedupe=False`` keeps every row,
    for inputs that were deduplicated upstream.  ``materialize`` chooses how
    the deduplicated rows are kept for the statistics passes: ``"cache"``
    (executor memory and disk, rebuilt from lineage if an executor is lost)
    or ``"checkpoint"`` (written to the session's ``spark.checkpoint.dir``,
    which cuts the lineage; for very large inputs).  Two small jobs compute the
    statistics; the returned tables are lazy projections over the persisted,
    deduplicated rows.
    """
    base = prepare(raw, standardized=standardized, dedupe=dedupe)
    persisted: list[DataFrame] = []
    if persist and materialize == "checkpoint":
        base = base.checkpoint(eager=True)
    elif persist:
        base = cache_bounded(base)
        persisted.append(base)
    fp = first_pass(base, state_codes, frequency_map)
    s, ranges, freq, state = fp.row, fp.ranges, fp.frequency, fp.state
    composite = fp.composite()
    q = exact_quantiles(
        base,
        {RATING: F.col(RATING), "value_composite": composite},
        {RATING: [0.5], "value_composite": list(tier_probs)},
        profile=fp.profile(),
    )
    median = q[RATING][0]
    cuts = tuple(q["value_composite"])

    stats = EnrichmentStats(
        rows_before=int(s["rows_before"] or 0),
        rows_after=int(s["rows_after"]),
        imputed_rows=int(s["imputed"]),
        median_rating=median,
        ranges=ranges,
        n_composites=fp.n_composites,
        cut_points=cuts,
        unmapped_locations=int(s["unmapped_loc"]),
        unmapped_frequencies=int(s["unmapped_freq"]),
    )
    _report_cleaning(stats.duplicates_dropped, stats.imputed_rows, median, stats.unmapped_locations)
    if stats.unmapped_frequencies:
        log.warning("%d frequency labels could not be mapped", stats.unmapped_frequencies)

    cleaned = _cleaned(base, median, state)

    enriched = with_features(cleaned, stats, frequency_map, tier_labels)
    return Enrichment(base=base, cleaned=cleaned, enriched=enriched, stats=stats, _persisted=persisted)
