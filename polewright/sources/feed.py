"""Parsing and validation of the download feed. Each delivery is one JSON document containing a whole session.

``{"laps": [{"Driver", "Team", "LapTime"}], "results": [{"Abbreviation", "TeamName", "Position"}]}``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.columns import SESSION_KEYS
from polewright.functions.values import parse_lap_time, parse_position
from polewright.relational.joins import union_by_name, semi_join, lookup

# Element schemas of the two payload arrays.
ELEMENT_SCHEMAS = {
    "laps": "struct<Driver: string, Team: string, LapTime: string>",
    "results": "struct<Abbreviation: string, TeamName: string, Position: string>",
}

DELIVERY_COLUMNS = ("delivery_id", *SESSION_KEYS, "received_at")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_deliveries(feed: DataFrame) -> DataFrame:
    """Parse each payload into ``laps`` and ``results`` arrays, and record any validation error in ``defect``.

    ``defect`` is ``no_session`` if a session key is null, ``malformed`` if the payload is not a
    complete JSON object with both arrays, and null for a valid delivery. The raw payload is
    retained only for invalid deliveries.
    """
    # Use a generator function so that downstream filters reuse the parsed arrays instead of reparsing.
    hashed_df = feed.withColumn("seal", F.sha2("payload", 256))
    parsed_df = hashed_df.select(
        *feed.columns,
        F.inline_outer(F.array(_parse_payload(F.col("payload"), F.col("seal")))),
    )
    has_null_key = F.greatest(*(F.isnull(column) for column in SESSION_KEYS))
    defect = F.when(has_null_key, "no_session").when(F.isnull("laps"), "malformed")
    return parsed_df.withColumns(
        {"defect": defect, "payload": F.when(defect.isNotNull(), F.col("payload"))}
    )


def get_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the parsed deliveries that passed validation, without deduplicating them."""
    return deliveries.where(F.isnull("defect")).select(
        *DELIVERY_COLUMNS, "laps", "results"
    )


def get_invalid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the distinct deliveries to quarantine, with their ``status`` and raw payload."""
    invalid_df = deliveries.where(F.isnotnull("defect"))
    return invalid_df.select(
        *DELIVERY_COLUMNS, F.col("defect").alias("status"), "payload"
    ).distinct()


def get_earliest_per_session(deliveries: DataFrame) -> DataFrame:
    """Return the first ``delivery_id`` received for each session, without reading the array columns."""
    return deliveries.groupBy(*SESSION_KEYS).agg(
        F.min(_arrival_order_key())["delivery_id"].alias("delivery_id")
    )


def get_latest_per_session(deliveries: DataFrame) -> DataFrame:
    """Return the last ``delivery_id`` received for each session, without reading the array columns."""
    return deliveries.groupBy(*SESSION_KEYS).agg(
        F.max(_arrival_order_key())["delivery_id"].alias("delivery_id")
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``delivery_id``. Duplicates share an ID, so no other column needs to be compared."""
    return deliveries.dropDuplicates(["delivery_id"])


def filter_deliveries_by_id(deliveries: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the deduplicated deliveries whose ID is in ``ids_df``."""
    return deduplicate_deliveries(semi_join(deliveries, ids_df, ["delivery_id"]))


def explode_laps(deliveries: DataFrame) -> DataFrame:
    """Explode ``laps`` into typed rows numbered from 1. Unparseable lap times become null."""
    return deliveries.select(
        *DELIVERY_COLUMNS, F.posexplode("laps").alias("place", "lap")
    ).select(
        *DELIVERY_COLUMNS,
        (F.col("place") + 1).cast("long").alias("lap_seq"),
        F.col("lap.Driver").alias("driver"),
        F.col("lap.Team").alias("team"),
        parse_lap_time(F.col("lap.LapTime")).alias("lap_time_ms"),
    )


def explode_results(deliveries: DataFrame) -> DataFrame:
    """Explode ``results`` into typed rows numbered from 1. Unparseable positions become null."""
    return deliveries.select(
        *DELIVERY_COLUMNS, F.posexplode("results").alias("place", "line")
    ).select(
        *DELIVERY_COLUMNS,
        (F.col("place") + 1).cast("long").alias("result_seq"),
        F.col("line.Abbreviation").alias("driver"),
        F.col("line.TeamName").alias("team_name"),
        parse_position(F.col("line.Position")).alias("position"),
    )


def get_delivery_headers(deliveries: DataFrame) -> DataFrame:
    """Return distinct parsed deliveries with each array replaced by its size, or by null if the delivery is invalid."""
    row_counts = {
        count_column: F.when(F.isnull("defect"), F.size(array_column)).cast("long")
        for count_column, array_column in {
            "lap_rows": "laps",
            "result_rows": "results",
        }.items()
    }
    return deliveries.withColumns(row_counts).drop(*ELEMENT_SCHEMAS).distinct()


def classify_deliveries(headers: DataFrame, stored_sessions: DataFrame) -> DataFrame:
    """Assign each delivery a status: its defect if invalid, otherwise ``stored``, ``superseded`` or ``accepted``."""
    sessions = union_by_name(
        headers.where(F.isnull("defect")).select(
            *SESSION_KEYS, _arrival_order_key().alias("arrival")
        ),
        stored_sessions.select(*SESSION_KEYS, F.lit(True).alias("is_stored")),
    )
    sessions = sessions.groupBy(*SESSION_KEYS).agg(
        F.min("arrival").alias("earliest"), F.bool_or("is_stored").alias("is_stored")
    )
    status = (
        F.when(F.col("is_stored"), "stored")
        .when(F.col("earliest.delivery_id") == F.col("delivery_id"), "accepted")
        .otherwise("superseded")
    )
    return lookup(headers, sessions, SESSION_KEYS).select(
        "delivery_id",
        F.coalesce("defect", status).alias("status"),
        "lap_rows",
        "result_rows",
    )


def _arrival_order_key() -> Column:
    return F.struct("received_at", "delivery_id")


def _parse_payload(payload: Column, payload_hash: Column) -> Column:
    """Parse a payload into a struct of both arrays, or null if either is missing.

    A single non-object element fails the typed parse of its whole array. Such payloads fall back to
    element-by-element parsing, where the invalid element becomes a row of nulls.
    """

    def parse_elements(document: Column, name: str) -> Column:
        return F.transform(
            document[name], lambda text: F.from_json(text, ELEMENT_SCHEMAS[name])
        ).alias(name)

    parsed_as_strings = _parse_strictly(
        payload, payload_hash, dict.fromkeys(ELEMENT_SCHEMAS, "string")
    )
    fallback = F.transform(
        parsed_as_strings,
        lambda document: F.struct(
            *(parse_elements(document, name) for name in ELEMENT_SCHEMAS)
        ),
    )
    return F.coalesce(
        F.get(_parse_strictly(payload, payload_hash, ELEMENT_SCHEMAS), 0),
        F.get(fallback, 0),
    )


def _parse_strictly(
    payload: Column, payload_hash: Column, element_schemas: dict[str, str]
) -> Column:
    """Return the parsed payload in a single-element array, or an empty array if it is not one complete document.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is parsed in a
    JSON array between two sentinel objects that hold ``payload_hash``. A payload cannot contain its own hash,
    so both sentinels appear at the expected indexes only if there is exactly one value between them.
    """
    fields = ", ".join(
        f"{name}: array<{schema}>" for name, schema in element_schemas.items()
    )
    sentinel = F.concat(F.lit('{"seal":"'), payload_hash, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"body":['),
        sentinel,
        F.lit(","),
        payload,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        envelope,
        f"body array<struct<{fields}, seal: string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def is_complete(result: Column) -> Column:
        body = result["body"]
        has_arrays = (F.get(body, 1)[name].isNotNull() for name in element_schemas)
        sentinels_match = (
            F.get(body, index)["seal"].eqNullSafe(payload_hash) for index in (0, 2)
        )
        return (
            result["corrupt"].isNull()
            & (F.size(body) == 3)
            & F.least(*has_arrays, *sentinels_match)
        )

    return F.transform(
        F.filter(F.array(parsed), is_complete),
        lambda result: result["body"][1].dropFields("seal"),
    )
