"""Transformations for activity catalogues, preferences, and daily planned and completed activities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    left,
    length,
    lit,
    transform,
)

from daybook.functions.formulas import named_exprs
from daybook.functions.lists import dedupe_case_insensitive, sorted_names
from daybook.functions.ratings import is_valid_rating
from daybook.functions.text import Replacements, apply_replacements, sentence_case
from daybook.operators.phases import (
    IS_PHASE_1,
    filter_to_phase_windows,
    get_valid_phase_windows,
)
from daybook.operators.skew import (
    COPY_COUNT_COL,
    can_broadcast,
    estimate_key_load,
    adaptive_skew_join,
    deduplicate_with_counts,
)
from daybook.operators.surveys import (
    join_details_to_surveys,
    filter_detail_kind,
    filter_survey_kind,
    is_completed,
    is_planned,
    join_surveys_to_days,
    get_survey_keys,
)
from daybook.protocol import DAY_KEY, EVENING_KINDS, PARTICIPANT_KEY, PHASE_1, PHASE_2
from daybook.session import materialize
from daybook.sources.study import Study

ACTIVITY_LIST_COLUMNS = ("logged", "planned", "completed")
MAX_REPLACEMENT_RULES = 10_000
MAX_BROADCAST_NAMES = 50_000
# SQL expressions that parse a bundle's JSON-encoded details into two arrays.
BUNDLED_IDS = "from_json(activityId, 'array<string>')"
BUNDLED_SCORES = "from_json(score, 'array<int>')"


def union_catalogs(study: Study) -> DataFrame:
    """Union the shared and user-defined catalogues, tagging each row with its ``source``."""
    shared_catalog = study.activities.select(
        lit("shared").alias("source"), "activityId", "name"
    )
    user_catalog = study.user_activities.select(
        lit("user").alias("source"), "activityId", "name"
    )
    return shared_catalog.unionByName(user_catalog)


def clean_catalog(study: Study) -> DataFrame:
    """Return the combined catalogue with names normalised to sentence case."""
    return union_catalogs(study).withColumn("name", sentence_case("name"))


def load_replacement_rules(study: Study) -> Replacements:
    """Collect the manually maintained spelling corrections in the order they are applied."""
    rules = (
        study.replacements.orderBy("ruleId").limit(MAX_REPLACEMENT_RULES + 1).collect()
    )
    if len(rules) > MAX_REPLACEMENT_RULES:
        raise ValueError(
            f"there are more than {MAX_REPLACEMENT_RULES} spelling corrections"
        )
    return [(rule.oldText, rule.newText) for rule in rules]


def apply_name_corrections(names: Column | str, rules: Replacements) -> Column:
    """Apply the rules to each name in an array, without re-sorting or deduplicating it."""
    return transform(names, lambda name: apply_replacements(name, rules))


def resolve_activity_names(
    df: DataFrame,
    catalog: DataFrame,
    read_twice: bool = False,
    lying_by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to every distinct ``name`` of its activity; unknown activities get a null.

    ``name_copies`` is the number of catalogue rows for a name, and ``name_no`` is the name's row
    number within its activity.

    A small catalogue is broadcast in full. A large one is mostly user-defined activities, while most
    input rows, including the hot keys, reference shared ones. In that case only the few shared
    entries are broadcast, and rows they resolve pass through the remaining shuffle join under a
    salted key that never matches. With ``read_twice`` those rows skip that join and its shuffle, at
    the cost of a second scan of ``df``.

    ``lying_by`` lists the keys that ``df`` is already partitioned by. Input partitioned by day is
    scanned twice, and the rows shuffled for the lookup are repartitioned by day afterwards. Input
    partitioned by participant is not moved; the names each participant uses are shuffled to it.
    """
    names = deduplicate_with_counts(
        catalog.select("activityId", "name"), "name_copies"
    ).selectExpr(
        "*", "row_number() OVER (PARTITION BY activityId ORDER BY name) AS name_no"
    )
    if can_broadcast(catalog):
        return df.join(broadcast(names), "activityId", "left")

    shared_ids = catalog.filter("source = 'shared'").select("activityId")
    shared_names = materialize(names.join(shared_ids, "activityId", "left_semi"))
    if shared_names.count() > MAX_BROADCAST_NAMES:
        return adaptive_skew_join(df, names, ["activityId"], "left")
    unmatched = df.join(broadcast(shared_names), "activityId", "left_anti")
    if read_twice or lying_by == DAY_KEY:
        resolved = adaptive_skew_join(unmatched, names, ["activityId"], "left")
        resolved = resolved.repartition(*lying_by) if lying_by else resolved
        return df.join(broadcast(shared_names), "activityId").unionByName(resolved)
    name_struct = "struct(name, name_copies, name_no)"
    with_shared = df.join(
        broadcast(shared_names.selectExpr("activityId", f"{name_struct} AS shared")),
        "activityId",
        "left",
    )
    if lying_by == PARTICIPANT_KEY:
        join_keys = ["activityId", *PARTICIPANT_KEY]
        used_names = adaptive_skew_join(
            unmatched.select(join_keys).distinct(), names, ["activityId"]
        )
        name_lookup = used_names.selectExpr(*join_keys, f"{name_struct} AS own").hint(
            "shuffle_hash"
        )
        joined = adaptive_skew_join(with_shared, name_lookup, join_keys, "left")
    else:
        name_key = coalesce(
            expr("if(shared IS NULL, '=' || activityId, NULL)"),
            F.hash(df.columns[0], "activityId").cast("string"),
        )
        name_lookup = names.selectExpr(
            "'=' || activityId AS name_key", f"{name_struct} AS own"
        )
        joined = with_shared.withColumn("name_key", name_key).join(
            name_lookup, "name_key", "left"
        )
    with_entry = joined.withColumn("entry", coalesce("shared", "own"))
    return with_entry.select("activityId", *df.drop("activityId").columns, "entry.*")


def phase_details(study: Study, phase_ids: Sequence[str]) -> DataFrame:
    """Return the details shown in diaries, with phase day, status flags and survey ``copies``.

    A detail is linked to a day through any survey on that date, regardless of kind. Phase 1 flags
    all details as ``logged``; phase 2 keeps only those that are ``planned`` or ``completed``.
    """
    details = (
        study.details if PHASE_1 in phase_ids else filter_detail_kind(study.details)
    )
    is_logged = expr(IS_PHASE_1)
    status_flags = is_logged, ~is_logged & is_planned(), ~is_logged & is_completed()
    surveys = filter_to_phase_windows(
        get_survey_keys(study.responses),
        get_valid_phase_windows(study.phases, phase_ids),
    )
    return join_details_to_surveys(
        details,
        surveys.withColumns(dict(zip(ACTIVITY_LIST_COLUMNS, status_flags))).filter(
            " OR ".join(ACTIVITY_LIST_COLUMNS)
        ),
    )


def detail_bundles(study: Study, phase_ids: Sequence[str]) -> DataFrame:
    """Collect each survey's details into one row, with its day, status flags and ``copies``.

    These *bundles* let all consumers share a single join of details to surveys. Skewed surveys get
    one bundle per distinct detail instead. A bundle's ``activityId`` and ``score`` are JSON-encoded
    lists, which shuffle far fewer bytes than native arrays with their offsets and padding.
    """
    details = (
        study.details if PHASE_1 in phase_ids else filter_detail_kind(study.details)
    )
    responses = study.responses
    survey_ids = details.select("surveyId").union(responses.select("surveyId"))
    n_partitions, is_skewed = estimate_key_load(survey_ids, "surveyId")

    def build_bundles(grouped_details: DataFrame, surveys: DataFrame) -> DataFrame:
        return join_details_to_surveys(
            grouped_details, get_survey_keys(surveys)
        ).select(
            *DAY_KEY,
            is_planned().alias("planned"),
            is_completed().alias("completed"),
            expr(f"{COPY_COUNT_COL} * repeats AS {COPY_COUNT_COL}"),
            *named_exprs(
                activityId="to_json(ticks.activityId)", score="to_json(ticks.score)"
            ),
        )

    def repartition_unskewed(df: DataFrame) -> DataFrame:
        unskewed = df if is_skewed is None else df.filter(~is_skewed)
        return unskewed.repartition(n_partitions, "surveyId")

    detail_struct = "struct(activityId, score)"
    agg_exprs = named_exprs(ticks=f"collect_list({detail_struct})", repeats="1L")
    bundles = build_bundles(
        repartition_unskewed(details).groupBy("surveyId").agg(*agg_exprs),
        repartition_unskewed(responses),
    )
    if is_skewed is None:
        return bundles
    skewed_details = deduplicate_with_counts(
        details.filter(is_skewed), "repeats"
    ).selectExpr("*", f"array({detail_struct}) AS ticks")
    return bundles.union(build_bundles(skewed_details, responses.filter(is_skewed)))


def explode_bundles(bundles: DataFrame) -> DataFrame:
    """Explode the output of :func:`detail_bundles` into one row per detail."""
    explode_expr = (
        f"inline(arrays_zip({BUNDLED_IDS}, {BUNDLED_SCORES})) AS (activityId, score)"
    )
    return bundles.selectExpr("* EXCEPT (activityId, score)", explode_expr)


def phase_details_from_bundles(bundles: DataFrame, phase_id: str) -> DataFrame:
    """Explode bundles into details with the status flags :func:`phase_details` sets for a phase."""
    is_logged = lit(phase_id == PHASE_1)
    status_flags = is_logged, ~is_logged & col("planned"), ~is_logged & col("completed")
    return explode_bundles(
        bundles.withColumns(dict(zip(ACTIVITY_LIST_COLUMNS, status_flags))).filter(
            " OR ".join(ACTIVITY_LIST_COLUMNS)
        )
    )


def daily_activity_lists(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate name-resolved :func:`phase_details` into the diary's sorted daily activity lists.

    ``logged`` keeps one entry per occurrence. ``planned`` and ``completed`` are deduplicated
    case-insensitively; they and their counts are null on days without such details. ``extra_aggs``
    see the ``copies`` of each logged detail only once, even if it has several names.
    """
    statuses = ("planned", "completed")
    # Shuffle each name with its count, and expand the duplicates only after grouping by day.
    name_with_count = f"struct(name, int({COPY_COUNT_COL} * name_copies) AS n)"
    list_aggs = named_exprs(
        logged="flatten(transform(collect_list(counted), c -> array_repeat(c.name, c.n)))",
        **{
            s: f"if(bool_or({s}), collect_set(name) FILTER (WHERE {s}), NULL)"
            for s in statuses
        },
    )
    return (
        df.selectExpr(
            "*", f"if(logged AND name IS NOT NULL, {name_with_count}, NULL) AS counted"
        )
        .withColumn(
            COPY_COUNT_COL, expr(f"if(NOT logged OR name_no > 1, 0, {COPY_COUNT_COL})")
        )
        .groupBy(DAY_KEY)
        .agg(*list_aggs, *extra_aggs)
        .withColumns({name: sorted_names(name) for name in ACTIVITY_LIST_COLUMNS})
        .withColumns({status: dedupe_case_insensitive(status) for status in statuses})
        .withColumns({f"n_{status}": array_size(status) for status in statuses})
    )


def phase_preferences(preferences: DataFrame, phase_id: str = PHASE_2) -> DataFrame:
    """Return the distinct activities that each participant chose for a phase.

    The participant id is the composite key minus its phase suffix, so ids may contain underscores.
    """
    suffix = f"_{phase_id}"
    key = col("participantPhaseId")
    return (
        preferences.filter(key.endswith(suffix) & col("activityId").isNotNull())
        .select(left(key, length(key) - len(suffix)).alias("pId"), "activityId")
        .distinct()
    )


def checked_activities(details: DataFrame) -> DataFrame:
    """Return the survey and activity ids of every detail with a non-null ``activityId``."""
    return details.filter(col("activityId").isNotNull()).select(
        "surveyId", "activityId"
    )


def completed_activities(study: Study) -> DataFrame:
    """Return activities checked in end-of-day surveys by participant and date, keeping duplicates."""
    surveys = get_survey_keys(filter_survey_kind(study.responses, EVENING_KINDS))
    return join_details_to_surveys(checked_activities(study.details), surveys).select(
        *DAY_KEY, "activityId"
    )


def plan_outcomes(study: Study, days: DataFrame) -> DataFrame:
    """Return ``planned`` and ``completed`` flags for each activity on the given days."""
    surveys = join_surveys_to_days(
        get_survey_keys(filter_detail_kind(study.responses)), days
    ).withColumns({"planned": is_planned(), "completed": is_completed()})
    return (
        join_details_to_surveys(
            filter_detail_kind(checked_activities(study.details)), surveys
        )
        .groupBy(*DAY_KEY, "activityId")
        .agg(
            bool_or("planned").alias("planned"), bool_or("completed").alias("completed")
        )
    )


def shared_catalog_details(study: Study) -> DataFrame:
    """Return the details whose activity is in the shared catalogue."""
    return study.details.join(study.activities, "activityId", "left_semi")


def with_participant(details: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each detail to every distinct participant who has a response with its ``surveyId``."""
    return join_details_to_surveys(
        details, responses.select("surveyId", "pId").dropna().distinct()
    )


def activity_scores(details: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_score`` per participant and activity for the given responses.

    Duplicate details are each counted; duplicate responses do not fan out their details.
    """
    rated_details = details.filter(
        col("activityId").isNotNull() & is_valid_rating("score")
    )
    return (
        with_participant(rated_details, responses)
        .groupBy("pId", "activityId")
        .agg(count("*").alias("n_ratings"), avg("score").alias("mean_score"))
    )
