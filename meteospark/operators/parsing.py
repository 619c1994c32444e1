"""Validating kept payloads against the declared observation schema.

A payload becomes an observation when it is one JSON object whose 'name' is a string,
'dt' an integer literal and 'main' an object. Anything else is quarantined with the first
failing check as its reason, so one bad document never fails a run. The HTTP status is not
consulted: service error bodies fail on their content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.jsonpayload import (
    accept_repeated_members,
    field,
    is_integer_type,
    is_number_type,
    is_object_type,
    is_string_type,
    parse_wrapped,
    unwrap_single_value,
    starts_as_object,
    type_name,
)

# The declared observation schema; every other payload member is ignored.
MAIN_SCHEMA = "struct<temp:double,feels_like:double,temp_min:double,temp_max:double,humidity:bigint>"
CLOUDS_SCHEMA = "struct<all:bigint>"
OBSERVATION_COLUMNS = ["run_date", "source_key", "seq", "name", "dt", "main", "clouds"]
REJECT_COLUMNS = ["run_date", "source_key", "http_status", "reason", "payload"]

# Reject reasons, in the order the checks run.
NOT_JSON = "not_json"
MISSING_NAME = "missing_name"
MISSING_DT = "missing_dt"
MISSING_MAIN = "missing_main"


_MAIN_NUMBERS = [
    ("temp", "double"), ("feels_like", "double"), ("temp_min", "double"),
    ("temp_max", "double"), ("humidity", "bigint"),
]


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Make sure CPU-heavy JSON judging runs on every core: when the input has fewer
    partitions than the cluster's default parallelism (a small table, or a file stored as
    one large row group), its rows are spread round-robin first. Large inputs, which scan
    as many splits, pass through untouched."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def judge_payloads(kept: DataFrame) -> DataFrame:
    """Every kept row with its parsed observation fields and a ``reason`` that is null for
    valid documents. Both ``parse_payloads`` and ``reject_bad_payloads`` are views of it,
    so a job that needs both can persist this once.

    The work is staged so that each payload is parsed once and each member's JSON type is
    computed once: parse, unwrap, pick members, type them, then decide and cast. The result
    leaves through a one-row generator: Catalyst does not push filters on generator output
    below it, so a later filter on ``reason`` or a measure never re-inlines the parse.
    """
    accept_repeated_members(kept)
    keep = [c for c in kept.columns if c != "payload"]
    doc = F.col("_doc")
    wrapped = kept.select(
        *keep, "payload",
        parse_wrapped("payload").alias("_wrapped"),
        starts_as_object("payload").alias("_is_object"),
    )
    parsed = wrapped.select(*keep, "payload", "_is_object", unwrap_single_value(F.col("_wrapped")).alias("_doc"))
    members = parsed.select(
        *keep, "payload", "_is_object",
        doc.isNotNull().alias("_is_json"),
        field(doc, "$.name").alias("_name"),
        field(doc, "$.dt").alias("_dt"),
        field(doc, "$.main").alias("_main"),
        field(doc, "$.clouds").alias("_clouds"),
    )
    main, clouds = F.col("_main"), F.col("_clouds")
    nested = members.select(
        *keep, "payload", "_is_object", "_is_json", "_name", "_dt",
        type_name(F.col("_name")).alias("_name_t"),
        type_name(F.col("_dt")).alias("_dt_t"),
        type_name(main).alias("_main_t"),
        type_name(clouds).alias("_clouds_t"),
        *[field(main, f"$.{m}").alias(f"_{m}") for m, _ in _MAIN_NUMBERS],
        field(clouds, "$.all").alias("_all"),
    )
    typed = nested.select(
        *keep, "payload", "_is_object", "_is_json", "_name", "_dt", "_name_t", "_dt_t",
        "_main_t", "_clouds_t",
        *[F.col(f"_{m}") for m, _ in _MAIN_NUMBERS], "_all",
        *[type_name(F.col(f"_{m}")).alias(f"_{m}_t") for m, _ in _MAIN_NUMBERS],
        type_name(F.col("_all")).alias("_all_t"),
    )

    def number(name: str, spark_type: str):
        return F.when(is_number_type(F.col(f"_{name}_t")), F.try_variant_get(F.col(f"_{name}"), "$", spark_type))

    reason = (
        F.when(~(F.col("_is_json") & F.col("_is_object")), F.lit(NOT_JSON))
        .when(~is_string_type(F.col("_name_t")), F.lit(MISSING_NAME))
        .when(~is_integer_type(F.col("_dt_t")), F.lit(MISSING_DT))
        .when(~is_object_type(F.col("_main_t")), F.lit(MISSING_MAIN))
    )
    main_struct = F.struct(*[number(m, t).alias(m) for m, t in _MAIN_NUMBERS])
    clouds_struct = F.when(is_object_type(F.col("_clouds_t")), F.struct(number("all", "bigint").alias("all")))
    judged = F.struct(
        *[F.col(c) for c in keep], F.col("payload"),
        reason.alias("reason"),
        F.try_variant_get(F.col("_name"), "$", "string").alias("name"),
        F.try_variant_get(F.col("_dt"), "$", "bigint").alias("dt"),
        main_struct.cast(MAIN_SCHEMA).alias("main"),
        clouds_struct.cast(CLOUDS_SCHEMA).alias("clouds"),
    )
    return typed.select(F.inline(F.array(judged)))


def parse_payloads(judged: DataFrame) -> DataFrame:
    """The valid observation documents of judged rows, in the declared nested schema."""
    return judged.where(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS)


def reject_bad_payloads(judged: DataFrame) -> DataFrame:
    """The quarantine: judged rows that are not observations, with the failing check."""
    return judged.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


_ORDER = ["fetched_at", "seq", "run_id"]


NARROW_JUDGED_COLUMNS = [
    "run_date", "source_key", "requested_city", "object_key", "run_id", "seq", "http_status", "fetched_at",
    "fp", "reason", "name", "dt", "main", "clouds", "payload",
]


def judge_landed(raw: DataFrame, *extra: str) -> DataFrame:
    """Every landed row that has a payload, judged where it is scanned and reduced to
    narrow columns: keys, order fields, a payload fingerprint, the judged fields, and the
    payload text for rejected rows only (the quarantine keeps it). ``extra`` columns pass through."""
    from meteospark.operators.landing import payload_fingerprint, with_source_key

    landed = with_source_key(spread_for_parsing(raw.where(F.col("payload").isNotNull()))).select(
        "run_date", "source_key", "requested_city", "object_key", "run_id", "seq", "http_status",
        "fetched_at", "payload", payload_fingerprint().alias("fp"), *extra,
    )
    judged = judge_payloads(landed)
    return judged.select(
        *[c for c in NARROW_JUDGED_COLUMNS if c != "payload"], *extra,
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
    )


def choose_latest(judged: DataFrame, raw: DataFrame) -> DataFrame:
    """The judged row of each run date's latest payload per source key, from narrow
    judged rows (``judge_landed``).

    The latest row is chosen among narrow rows, so payload bodies are never shuffled. The
    rule "then greatest payload in binary order" needs the text only when two different
    bodies tie on (fetched_at, seq, run_id): a second maximum, over the negated
    fingerprint, detects exactly those keys, and only their rows are re-read from ``raw``
    and compared in full, or nothing at all when there are none. The narrow result is written under the shared
    checkpoint folder before the tie check, so nothing is judged twice, with a ``tied`` flag: where no
    key ties, Parquet's statistics answer the check without reading a row. Repeated identical rows
    in ``judged`` change nothing.
    """
    from meteospark.operators.landing import with_source_key
    from meteospark.session import cut_lineage

    fp = F.col("fp")
    highest = F.max(F.struct(
        *_ORDER, "fp", "requested_city", "object_key", "http_status", "reason", "name", "dt", "main", "clouds",
        "payload",
    )).alias("hi")
    lowest = F.max(F.struct(*_ORDER, (-fp["len"]).alias("len"), (-fp["h1"]).alias("h1"), (-fp["h2"]).alias("h2"))).alias("lo")
    hi, lo = F.col("hi"), F.col("lo")
    tied = (hi["fp"]["len"] != -lo["len"]) | (hi["fp"]["h1"] != -lo["h1"]) | (hi["fp"]["h2"] != -lo["h2"])
    columns = ["requested_city", "object_key", "run_id", "seq", "http_status", "fetched_at", "payload", "reason", "name", "dt", "main", "clouds"]
    chosen = cut_lineage(judged.groupBy("run_date", "source_key").agg(highest, lowest).select(
        "run_date", "source_key", *[hi[c].alias(c) for c in columns], tied.alias("tied")), "latest-judged")
    settled = chosen.where(~F.col("tied")).drop("tied")
    ties = chosen.where("tied").select("run_date", "source_key", *_ORDER)
    if ties.isEmpty():
        return settled
    candidates = with_source_key(raw.where(F.col("payload").isNotNull())).join(
        ties, ["run_date", "source_key", *_ORDER], "left_semi")
    resolved = judge_payloads(candidates.groupBy("run_date", "source_key").agg(
        F.max(F.struct(*_ORDER, "payload", "http_status", "object_key", "requested_city")).alias("w")
    ).select(
        "run_date", "source_key", "w.requested_city", "w.object_key", "w.run_id", "w.seq", "w.http_status",
        "w.fetched_at", "w.payload",
    ))
    resolved = resolved.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    return settled.unionByName(resolved.select(*settled.columns))


def judge_latest(raw: DataFrame) -> DataFrame:
    """The judged row of each run date's latest payload per source key, computed without
    shuffling payload bodies: ``choose_latest(judge_landed(raw), raw)``.

    Same columns and values as ``judge_payloads(latest_payload_per_source(raw))``, with
    ``payload`` kept for rejected rows only.
    """
    return choose_latest(judge_landed(raw), raw)
