"""Find which customer ids and emails belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillbook.operators.components import connected_components
from tillbook.privacy import same_email
from tillbook.sources.tables import stored


def _node(kind: str, value: Column) -> Column:
    return F.concat(F.lit(f"{kind}:"), value)


def customer_identities(sales_tx_raw: DataFrame, hist_sales: DataFrame) -> DataFrame:
    """Every customer id and email with its person: kind, identifier, person_id, identifiers.

    An id and an email in one transaction belong together, and so do ids that
    spell one number (C0012, 012 and 12), also over chains of any length.
    ``person_id`` is the person's smallest id, or smallest email without one;
    ``identifiers`` counts the person's ids and emails. NULL and empty values
    are none.

    Ids of one number are all linked to that number, not to each other, so
    links never outnumber identifiers and transactions.
    """
    email = F.nullif(same_email(F.col("email")), F.lit(""))
    sales = stored(sales_tx_raw.select(F.col("customer_id").cast("string").alias("id"), email.alias("email")).distinct(), "sales-identifiers")
    ids = sales.select("id").unionByName(hist_sales.select(F.col("customer_id").alias("id")))
    found = (
        ids.select(F.lit("id").alias("kind"), F.col("id").alias("identifier"))
        .unionByName(sales.select(F.lit("email").alias("kind"), F.col("email").alias("identifier")))
        .where("identifier <> ''")
        .distinct()
    )
    found = stored(found.withColumn("node", F.concat_ws(":", "kind", "identifier")), "identifiers")

    number = F.regexp_replace("identifier", "^C?0*", "")
    spelled = found.where((F.col("kind") == "id") & F.col("identifier").rlike(r"^C?[0-9]+\z"))
    links = sales.where("id IS NOT NULL AND email IS NOT NULL").select(_node("id", F.col("id")).alias("a"), _node("email", F.col("email")).alias("b"))
    groups = connected_components(links.unionByName(spelled.select(F.col("node").alias("a"), _node("number", number).alias("b"))))

    # Stored before the join, so that a person with very many identifiers can be split over tasks.
    known = stored(found.join(groups, "node", "left").select("kind", "identifier", F.coalesce("component", "node").alias("person")), "persons")
    smallest = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("identifier")))
    persons = known.groupBy("person").agg(F.coalesce(smallest("id"), smallest("email")).alias("person_id"), F.count(F.lit(1)).alias("identifiers"))
    return known.join(stored(persons, "person-ids"), "person").select("kind", "identifier", "person_id", "identifiers")
