"""Account statements: what each client was charged and paid, entry by entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.ordinals import running_sums
from atelier.sources.tables import Tables


def client_statements(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Charges for completed sessions and completed payments per client, in date order, with the balance owed.

    On one day charges come before payments.  Numbers and balances are running sums over parts of the
    date order, so a client with a large share of all entries (an agency, say) does not hold up one task.
    """
    charges = bookings.where("status = 'completed'").select(
        "client_id", F.col("session_date").alias("entry_date"), F.lit("charge").alias("kind"), F.col("booking_id").alias("record_id"),
        F.col("total_price").alias("amount"),
    )
    paid = payments.where("status = 'completed'").join(bookings.select("booking_id", "client_id"), "booking_id").select(
        "client_id", F.to_date("payment_date").alias("entry_date"), F.lit("payment").alias("kind"), F.col("payment_id").alias("record_id"),
        "amount",
    )
    owed = F.when(F.col("kind") == "charge", F.col("amount")).otherwise(-F.col("amount"))
    entries = running_sums(
        charges.unionByName(paid), ["client_id"], ["entry_date", "kind", "record_id"], {"entry_no": F.lit(1), "balance": owed}
    )
    return entries.select(
        "client_id", F.col("entry_no").cast("int"), "entry_date", "kind", "record_id", "amount", F.col("balance").cast("decimal(20,2)")
    )


def client_statements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return client_statements(t.bookings, t.payments)


CLIENT_STATEMENTS_SQL = """
WITH entries AS (
  SELECT client_id, session_date AS entry_date, 'charge' AS kind, booking_id AS record_id, total_price AS amount, total_price AS owed
  FROM bookings WHERE status = 'completed'
  UNION ALL
  SELECT client_id, CAST(payment_date AS DATE), 'payment', payment_id, amount, -amount
  FROM payments p JOIN bookings USING (booking_id) WHERE p.status = 'completed')
SELECT client_id, row_number() OVER entry AS entry_no, entry_date, kind, record_id, amount, sum(owed) OVER entry AS balance
FROM entries WINDOW entry AS (PARTITION BY client_id ORDER BY entry_date, kind, record_id)
"""
