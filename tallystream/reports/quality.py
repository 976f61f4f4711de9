"""Data quality metrics and routing audits for ingested rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import rules
from tallystream.functions.json_values import json_number, json_type
from tallystream.functions.times import parse_timestamp, utc_date
from tallystream.operators import silver
from tallystream.operators.dedup import window_by_key
from tallystream.operators.messages import with_json_body
from tallystream.operators.skew import salted_join
from tallystream.reports.dashboard import with_shares
from tallystream.reports.lateness import is_late, with_max_event_time
from tallystream.schemas import EVENT


def expectation_metrics(raw: DataFrame) -> DataFrame:
    """Count passes and failures per expectation, over all rows and over the first copy of each id.

    Each row's results are packed into a bitmask, so a single hash aggregation by id produces both
    sets of counts.
    """
    rules_by_bit = dict(enumerate(rules.EXPECTATIONS))
    bitmask = sum(
        rules.meets_expectation(rule).cast("int") * (1 << bit)
        for bit, rule in rules_by_bit.items()
    )
    id_metrics = (
        raw.withColumn("outcomes", bitmask)
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("copies"),
            F.min_by("outcomes", "arrival_seq").alias("first_outcomes"),
            *(
                F.expr(f"sum(getbit(outcomes, {bit})) AS {rule}")
                for bit, rule in rules_by_bit.items()
            ),
        )
    )
    rule_structs = ", ".join(
        f"""struct(
            '{rule}' AS rule_name,
            coalesce(sum({rule}), 0) AS raw_passed,
            coalesce(sum(copies - {rule}), 0) AS raw_failed,
            count_if(getbit(first_outcomes, {bit}) = 1) AS passed,
            count_if(getbit(first_outcomes, {bit}) = 0) AS failed)"""
        for bit, rule in rules_by_bit.items()
    )
    return id_metrics.selectExpr(f"inline(array({rule_structs}))")


def routing_audit(raw: DataFrame) -> DataFrame:
    """Count rows per route for each ingestion date. The route counts sum to the raw row count.

    Rows are pre-aggregated so the window processes at most one row per id and date.
    """
    daily_id_counts = (
        raw.withColumn("verdict", rules.quarantine_status())
        .withColumn("landed", parse_timestamp("ingested_at"))
        .groupBy("transaction_id", utc_date("landed").alias("ingest_date"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.expr("count_if(verdict = 'ok') AS valid"),
            F.expr("count_if(verdict = 'unrouted') AS unrouted"),
            F.expr("min_by(verdict = 'ok', arrival_seq) AS opens_valid"),
            F.min("arrival_seq").alias("first_seq"),
        )
    )
    arrival_window = window_by_key(["transaction_id"], ["first_seq"])
    is_first_day = F.row_number().over(arrival_window) == 1
    return (
        daily_id_counts.withColumns(
            {
                "id_is_clean": F.first("opens_valid").over(arrival_window),
                "clean": (F.col("opens_valid") & is_first_day).cast("int"),
            }
        )
        .groupBy("ingest_date")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.expr("sum(raw_rows - valid - unrouted) AS quarantined"),
            F.sum("unrouted").alias("unrouted"),
            F.sum("clean").alias("clean"),
            F.expr("sum(IF(id_is_clean, valid - clean, 0)) AS duplicates"),
            F.expr("sum(IF(id_is_clean, 0, valid)) AS shadowed"),
        )
    )


def strict_routes(raw: DataFrame) -> DataFrame:
    """Assign each row one ``route``: ``quarantine``, ``clean`` or ``duplicate``.

    A null type fails validation here, and the first *valid* copy of an id is the clean one.
    Duplicates reference its ``arrival_seq`` in ``duplicate_of``.
    """
    duplicate_ids = (
        raw.filter(rules.is_valid())
        .groupBy("transaction_id")
        .agg(F.min("arrival_seq").alias("clean_seq"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    return (
        salted_join(raw, duplicate_ids, ["transaction_id"], "arrival_seq", "left")
        .withColumn("error_reason", rules.first_fault(rules.STRICT_REJECTION_RULES))
        .withColumn(
            "duplicate_of",
            F.expr(
                "IF(error_reason IS NULL AND clean_seq < arrival_seq, clean_seq, NULL)"
            ),
        )
        .withColumn(
            "route",
            F.when(F.isnotnull("error_reason"), "quarantine")
            .when(F.isnotnull("duplicate_of"), "duplicate")
            .otherwise("clean"),
        )
        .drop("clean_seq")
    )


def event_mix(raw: DataFrame) -> DataFrame:
    """Return the row count and share per category: each error reason, duplicate, late, large and normal."""
    status_counts = raw.groupBy(rules.quarantine_status().alias("kind")).count()
    clean_category = (
        F.when(is_late(), "late")
        .when(F.col("amount") > rules.LARGE_AMOUNT_THRESHOLD, "large")
        .otherwise("normal")
    )
    transactions = silver.clean(raw).select("arrival_seq", "event_timestamp", "amount")
    clean_counts = (
        with_max_event_time(transactions).groupBy(clean_category.alias("kind")).count()
    )
    # The duplicate count is the valid row count minus the clean row count.
    counts = (
        status_counts.replace("ok", "duplicate", "kind")
        .union(clean_counts.selectExpr("stack(2, kind, count, 'duplicate', -count)"))
        .groupBy("kind")
        .agg(F.sum("count").alias("row_count"))
        .filter("row_count > 0")
    )
    return with_shares(counts)


def rule_set_disagreement(raw: DataFrame) -> DataFrame:
    """Count rows for each combination of ingestion validation status and quarantine status."""
    ingestion_status = F.coalesce(
        rules.first_fault(rules.INGESTION_REJECTION_RULES), F.lit("ok")
    )
    return raw.groupBy(
        ingestion_status.alias("front_verdict"),
        rules.quarantine_status().alias("quarantine_verdict"),
    ).agg(F.count("*").alias("row_count"))


def column_profile(raw: DataFrame) -> DataFrame:
    """Count nulls, NaNs, empty strings, populated values and distinct populated values per event column."""
    stack_args = ", ".join(
        (
            f"'{name}', {name}, double(NULL)"
            if dtype == "string"
            else f"'{name}', string(NULL), {name}"
        )
        for name, dtype in EVENT.items()
    )
    value_counts = (
        raw.selectExpr(
            f"stack({len(EVENT)}, {stack_args}) AS (column_name, text, number)"
        )
        .groupBy("column_name", "text", "number")
        .count()
    )
    is_present = "text != '' OR (number IS NOT NULL AND NOT isnan(number))"
    conditions = {
        "null_count": "text IS NULL AND number IS NULL",
        "nan_count": "isnan(number)",
        "empty_count": "text = ''",
        "present_count": is_present,
    }
    # Add a zero-count row per column so that an empty table still reports every column.
    all_columns = raw.sparkSession.sql(
        f"SELECT explode(array{tuple(EVENT)}) column_name, 0 count"
    )
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            ),
            F.expr(f"count_if({is_present}) AS distinct_count"),
        )
    )


def missing_amount_origins(raw: DataFrame) -> DataFrame:
    """Count rows with a missing amount by its ingested value and its form in the source payload.

    ``landed_as`` is ``null`` or ``nan``. ``sent_as`` is ``absent``, ``nan``, ``malformed_json`` or the
    JSON type of the payload's amount. Only the payloads of these rows are parsed.
    """
    sent_as = (
        F.when(F.isnull("body"), rules.MALFORMED_JSON)
        .when(~F.map_contains_key("body", "amount"), "absent")
        .when(F.isnan(json_number("body.amount")), "nan")
        .otherwise(json_type("body.amount"))
    )
    landed_as = F.when(F.isnull("amount"), "null").otherwise("nan")
    missing_amount_rows = raw.filter(rules.QUARANTINE_RULES["missing_amount"])
    return (
        with_json_body(missing_amount_rows, "raw_payload")
        .groupBy(landed_as.alias("landed_as"), sent_as.alias("sent_as"))
        .agg(F.count("*").alias("row_count"))
    )
