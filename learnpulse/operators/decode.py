"""Decode raw topic messages into typed events, with a quarantine for the rest.

A message is parsed once into a VARIANT.  Rejected messages are kept with a
reason instead of failing the job:

* ``null_value``  – a tombstone (null value);
* ``not_json``    – text that does not parse, including empty text;
* ``not_object``  – valid JSON that is not an object;
* ``no_user_id``  – (activity only) an object without a ``user_id`` key.

Every input row lands in exactly one of the decoded output and the
quarantine.  Activity topics can hold replayed copies of a message (same
partition and offset); those count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.functions import jsonfields as J

ENVELOPE = ["seq", "kafka_partition", "kafka_offset", "event_time"]
MESSAGE_KEY = ["kafka_partition", "kafka_offset"]
ISO_TIMESTAMP = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?\s*$"

# Focus event fields with their defaults when absent.
FOCUS_TEXT_DEFAULTS = {
    "user_id": "unknown",
    "department": "UNKNOWN",
    "section": "A",
    "mentor_id": "unknown",
}
FOCUS_YEAR_DEFAULT = 1
FOCUS_TIME_DEFAULT = 0
FOCUS_CORRECT_DEFAULT = False

# Expected JSON types of focus fields, for the validation report.
FOCUS_FIELD_TYPES = [
    ("user_id", "string"),
    ("department", "string"),
    ("year", "integer"),
    ("section", "string"),
    ("mentor_id", "string"),
    ("time_spent", "integer"),
    ("correct", "boolean"),
]

REJECT_REASONS = ["null_value", "not_json", "not_object", "no_user_id", "bad_field"]


def classify(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_doc`` (parsed VARIANT) and ``reason`` (null when the message is an object)."""
    value = F.col(value_col)
    doc = J.parse_json(value)
    return raw.withColumn("_doc", doc).withColumn(
        "reason",
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.col("_doc").isNull(), F.lit("not_json"))
        .when(~J.looks_like_object(value), F.lit("not_object")),
    )


# --------------------------------------------------------------------------- focus


FOCUS_EVENT_COLUMNS = ENVELOPE + [name for name, _ in FOCUS_FIELD_TYPES]
STAGED_EXTRA = ["value", "reason"]


def _with_kinds(df: DataFrame, names: list[str]) -> DataFrame:
    """Add each field's JSON type (``_k_<name>``) in its own projection.

    Keeping the type names apart from the coercions keeps every generated
    method small; the coercions then only compare strings.
    """
    return df.select("*", *[J.json_type(F.col("_f_" + n)).alias("_k_" + n) for n in names])


def _focus_fields(classified: DataFrame) -> DataFrame:
    doc = F.col("_doc")
    names = [name for name, _ in FOCUS_FIELD_TYPES]
    with_fields = classified.select(
        *ENVELOPE,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        *[J.field(doc, name).alias("_f_" + name) for name in names],
    )
    typed = _with_kinds(with_fields, names)

    def v(n):
        return F.col("_f_" + n)

    def k(n):
        return F.col("_k_" + n)

    return typed.select(
        *ENVELOPE,
        *STAGED_EXTRA,
        J.as_text(v("user_id"), FOCUS_TEXT_DEFAULTS["user_id"], k("user_id")).alias("user_id"),
        J.as_text(v("department"), FOCUS_TEXT_DEFAULTS["department"], k("department")).alias("department"),
        J.as_int(v("year"), FOCUS_YEAR_DEFAULT, k("year")).alias("year"),
        J.as_text(v("section"), FOCUS_TEXT_DEFAULTS["section"], k("section")).alias("section"),
        J.as_text(v("mentor_id"), FOCUS_TEXT_DEFAULTS["mentor_id"], k("mentor_id")).alias("mentor_id"),
        J.as_long(v("time_spent"), FOCUS_TIME_DEFAULT, kind=k("time_spent")).alias("time_spent"),
        J.as_flag(v("correct"), FOCUS_CORRECT_DEFAULT, k("correct")).alias("correct"),
    )


def stage_focus_messages(focus_messages: DataFrame) -> DataFrame:
    """Every message once, parsed once: envelope, ``reason`` (null when
    accepted), ``value`` (kept only for rejected rows) and the decoded fields.

    A job writes this once and splits it into events and quarantine, so the
    message text is parsed a single time however many outputs use it.
    """
    return _focus_fields(classify(focus_messages))


def rows_where(df: DataFrame, condition, columns: list) -> DataFrame:
    """Rows meeting ``condition``, with ``columns``, each expression evaluated once.

    A filter on the decode outcome would be pushed below the preceding
    projections (and below a repartition), inlining the JSON parse into the
    predicate: every message would be parsed twice, the first time before
    the rows are spread.  Exploding a zero-or-one element array keeps the
    outcome and the decoded fields in one projection.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    packed = F.when(condition, F.array(F.struct(*cols)))
    return df.select(F.explode(packed).alias("_row")).select("_row.*")


def events_of(staged: DataFrame, columns: list[str]) -> DataFrame:
    return rows_where(staged, F.col("reason").isNull(), columns)


def quarantine_of(staged: DataFrame) -> DataFrame:
    return rows_where(staged, F.col("reason").isNotNull(), [*ENVELOPE, "value", "reason"])


def decode_focus_events(focus_messages: DataFrame) -> DataFrame:
    """Typed focus events, one per message whose value is a JSON object.

    Columns: seq, kafka_partition, kafka_offset, event_time, user_id,
    department, year, section, mentor_id, time_spent, correct.
    Repeated messages (producer retries) stay separate rows.
    """
    return events_of(stage_focus_messages(focus_messages), FOCUS_EVENT_COLUMNS)


def quarantine_focus_messages(focus_messages: DataFrame) -> DataFrame:
    """Focus messages that cannot be decoded, with the reason."""
    return quarantine_of(stage_focus_messages(focus_messages))


def focus_field_report(focus_messages: DataFrame) -> DataFrame:
    """Per focus field: how many decoded messages lacked it, held null, or held a wrong JSON type.

    One scan with conditional counts, then the 21 counts are unpivoted into
    seven rows (always seven, zeros included).
    """
    classified = classify(focus_messages)
    doc = F.col("_doc")
    checks = rows_where(
        classified,
        F.col("reason").isNull(),
        [J.type_check(J.field(doc, name), kind).alias(name) for name, kind in FOCUS_FIELD_TYPES],
    )
    aggs = []
    for name, _ in FOCUS_FIELD_TYPES:
        for status, label in (("absent", "absent"), ("null", "null_value"), ("wrong_type", "wrong_type")):
            aggs.append(F.count_if(F.col(name) == status).alias(f"{name}__{label}"))
    counts = checks.agg(*aggs)
    stack_args = ", ".join(
        f"'{name}', `{name}__absent`, `{name}__null_value`, `{name}__wrong_type`" for name, _ in FOCUS_FIELD_TYPES
    )
    return counts.select(
        F.expr(f"stack({len(FOCUS_FIELD_TYPES)}, {stack_args}) as (field, absent, null_value, wrong_type)")
    ).select(
        "field",
        F.col("absent").cast("bigint"),
        F.col("null_value").cast("bigint"),
        F.col("wrong_type").cast("bigint"),
    )


def rejected_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected messages counted by reason."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


# --------------------------------------------------------------------------- activity


def _classify_activity(activity_messages: DataFrame) -> DataFrame:
    classified = classify(activity_messages)
    has_user = J.field(F.col("_doc"), "user_id").isNotNull()
    return classified.withColumn(
        "reason", F.when(F.col("reason").isNull() & ~has_user, F.lit("no_user_id")).otherwise(F.col("reason"))
    )


ACTIVITY_EVENT_COLUMNS = [
    "seq",
    "kafka_partition",
    "kafka_offset",
    "event_time",
    "user_id",
    "event_type",
    "topic",
    "is_correct",
    "duration",
]


def _activity_fields(classified: DataFrame) -> DataFrame:
    doc = F.col("_doc")
    names = ["user_id", "event_type", "topic", "is_correct", "duration", "timestamp"]
    staged = classified.select(
        *ENVELOPE,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        *[J.field(doc, name).alias("_f_" + name) for name in names],
    )
    typed = _with_kinds(staged, names)

    def v(n):
        return F.col("_f_" + n)

    def k(n):
        return F.col("_k_" + n)

    # A bare time of day would be read as today's, so only a full date and time counts.
    text = F.when(k("timestamp") == J.STRING, F.variant_get(v("timestamp"), "$", "string"))
    stamped = F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp"))
    return typed.select(
        "seq",
        "kafka_partition",
        "kafka_offset",
        F.coalesce(stamped, F.col("event_time")).alias("event_time"),
        F.col("event_time").alias("arrival_time"),
        *STAGED_EXTRA,
        J.as_text(v("user_id"), None, k("user_id")).alias("user_id"),
        J.as_text(v("event_type"), "", k("event_type")).alias("event_type"),
        J.as_text(v("topic"), None, k("topic")).alias("topic"),
        J.as_flag(v("is_correct"), False, k("is_correct")).alias("is_correct"),
        J.as_long(v("duration"), 0, true_as_one=False, kind=k("duration")).alias("duration"),
    )


def stage_activity_messages(activity_messages: DataFrame) -> DataFrame:
    """Every distinct message once, parsed once (see ``stage_focus_messages``).

    ``event_time`` is the stamped ``timestamp`` field (ISO-8601, converted to
    UTC), or the envelope time when that is absent or unparseable;
    ``arrival_time`` keeps the envelope time.  Copies (same partition and
    offset) are removed after decoding, so the de-duplicating shuffle moves
    narrow typed rows rather than raw message text.
    """
    return _activity_fields(_classify_activity(activity_messages)).dropDuplicates(MESSAGE_KEY)


def decode_activity_events(activity_messages: DataFrame) -> DataFrame:
    """Typed learning events, one per distinct message (partition, offset)."""
    return events_of(stage_activity_messages(activity_messages), ACTIVITY_EVENT_COLUMNS)


def with_decoded_user(activity_messages: DataFrame, name: str) -> DataFrame:
    """The messages as they are, copies included, and in column ``name`` the user id each decodes to."""
    user = J.field(F.col("_doc"), "user_id")
    decoded = F.when(F.col("reason").isNull(), J.as_text(user, None, J.json_type(user)))
    return _classify_activity(activity_messages).select(*activity_messages.columns, decoded.alias(name))


def quarantine_activity_messages(activity_messages: DataFrame) -> DataFrame:
    """Distinct activity messages that cannot be decoded or lack ``user_id``, with the reason.

    The envelope ``event_time`` is reported, as read from the topic.
    """
    return activity_quarantine_of(stage_activity_messages(activity_messages))


def activity_quarantine_of(staged: DataFrame) -> DataFrame:
    """Rejected rows of staged activity messages, with the envelope time as read."""
    return rows_where(
        staged,
        F.col("reason").isNotNull(),
        ["seq", "kafka_partition", "kafka_offset", F.col("arrival_time").alias("event_time"), "value", "reason"],
    )
