"""Customer master data: typing the export and choosing active customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import active_flag
from tallyspark.session import allow_hash_joins

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "is_active"]


def distinct_customer_rows(customers: DataFrame) -> DataFrame:
    """Identical export lines count once; differing lines of one id are all kept."""
    return customers.select(*CUSTOMER_COLUMNS).distinct()


def read_customers(customers: DataFrame) -> DataFrame:
    """Typed customer records: ``is_active`` text read as a boolean.

    One row per distinct export line.  Text columns stay as stored; the flag is
    true only for ``true`` or ``1`` after trimming and lower-casing.
    """
    return distinct_customer_rows(customers).withColumn("is_active", active_flag("is_active"))


def active_customers(customers: DataFrame) -> DataFrame:
    """``(customer_id, city)`` of every distinct active export line.

    An id exported twice as active with two cities keeps both rows, so a join
    against it repeats that customer's order lines, as the daily job always has.
    """
    return (
        distinct_customer_rows(customers)
        .where(active_flag("is_active"))
        .select("customer_id", "city")
    )


def join_active_customers(records: DataFrame, customers: DataFrame) -> DataFrame:
    """``records`` of active customers, with the customer's city.

    One wholesale customer can hold a large share of all records, and these
    meet in one partition.  Customers are the side kept in memory, so that the
    records pass by and are never sorted.
    """
    allow_hash_joins(records.sparkSession)
    return records.join(active_customers(customers), "customer_id")


def customer_id_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids exported more than once and how much their copies disagree."""
    distinct_rows = distinct_customer_rows(customers).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(active_flag("is_active")).alias("active_rows"),
        F.count_distinct("city").alias("cities"),
    )
    repeated = (
        customers.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
    return repeated.join(distinct_rows, "customer_id").select(
        "customer_id", "rows", "distinct_rows", "active_rows", "cities"
    )


def city_spelling_variants(customers: DataFrame) -> DataFrame:
    """City values that differ only by case or surrounding blanks.

    Such variants split summary groups.  The canonical form trims white space
    and lower-cases; every stored value sharing its canonical form with another
    stored value is listed with the number of customer rows holding it.
    """
    per_value = (
        customers.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("canonical", F.lower(F.regexp_replace("city", r"^\s+|\s+$", "")))
    )
    shared = (
        per_value.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )
    return per_value.join(shared, "canonical", "left_semi").select("canonical", "city", "customers")


def customer_current_records(customers: DataFrame) -> DataFrame:
    """One current record per customer id.

    The export repeats some lines and sends some ids again with another city
    and the opposite flag.  Resolution rule, in order: an active line wins over
    an inactive one (the later correction of a deactivated account is the
    active one); among equals, the line with a known city, then the one whose
    city and e-mail are non-empty, then the smallest line by value so the pick
    is deterministic.  ``export_lines`` counts the id's lines and
    ``conflicting`` says whether its distinct lines disagree on city or flag.
    """
    typed = read_customers(customers)
    rank_key = F.struct(
        (~F.col("is_active")).alias("inactive"),
        F.col("city").isNull().alias("no_city"),
        F.col("email").isNull().alias("no_email"),
        F.col("city"),
        F.col("first_name"),
        F.col("last_name"),
        F.col("email"),
    )
    picked = typed.groupBy("customer_id").agg(
        F.min_by(
            F.struct("first_name", "last_name", "email", "city", "is_active"), rank_key
        ).alias("rec"),
        (F.count_distinct(F.coalesce("city", F.lit("\u0000"))) > 1).alias("city_conflict"),
        (F.count_distinct("is_active") > 1).alias("flag_conflict"),
    )
    lines = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("export_lines"))
    return picked.join(lines, "customer_id").select(
        "customer_id",
        "rec.first_name",
        "rec.last_name",
        "rec.email",
        "rec.city",
        "rec.is_active",
        "export_lines",
        (F.col("city_conflict") | F.col("flag_conflict")).alias("conflicting"),
    )


def customer_export_history(exports: DataFrame) -> DataFrame:
    """Dated city and status of every customer, from successive exports of their site.

    ``exports`` has site, run_date and customers, the export's rows in file
    order; the first row of a customer id counts.  One row per longest stretch
    of successive exports that hold the customer unchanged, valid from its
    first export until the site's next export after it (null: still valid).
    """
    by_site = Window.partitionBy("site").orderBy("run_date")
    numbered = exports.withColumn("no", F.row_number().over(by_site)).withColumn("next_date", F.lead("run_date").over(by_site))
    seen = (
        numbered.select("site", "run_date", "no", "next_date", F.posexplode("customers").alias("place", "row"))
        .where(F.col("row.customer_id").isNotNull())
        .groupBy("site", F.col("row.customer_id").alias("customer_id"), "run_date", "no", "next_date")
        .agg(F.min_by(F.struct("row.city", active_flag("row.is_active").alias("is_active")), "place").alias("state"))
    )
    customer = Window.partitionBy("site", "customer_id").orderBy("no")
    same = (F.lag("no").over(customer) == F.col("no") - 1) & F.lag("state").over(customer).eqNullSafe(F.col("state"))
    return (
        seen.withColumn("begins", F.when(same, 0).otherwise(1))
        .withColumn("stretch", F.sum("begins").over(customer))
        .groupBy("site", "customer_id", "stretch", "state")
        .agg(F.min("run_date").alias("valid_from"), F.max_by("next_date", "no").alias("valid_to"))
        .select("site", "customer_id", "valid_from", "valid_to", "state.city", "state.is_active")
    )


def possible_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customer ids that may be one person: the same e-mail, or the same first and nearly the same last name.

    Last names may differ by one character.  Two such names become equal when
    at most one character is left out of each, so every name is filed under
    itself and all its shortened forms, and only names in one file are
    compared.  Pairs are formed between distinct names and e-mails, not rows.
    """
    plain = lambda c: F.nullif(F.lower(F.trim(c)), F.lit("")).alias(c)
    rows = customers.select("customer_id", *map(plain, ("first_name", "last_name", "email", "city"))).distinct()
    mail = rows.where(F.col("email").isNotNull()).select("customer_id", "email").distinct()
    named = rows.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).select("customer_id", "first_name", "last_name").distinct()

    def pairs(left: DataFrame, right: DataFrame, keys: list[str], reason: str) -> DataFrame:
        joined = left.withColumnRenamed("customer_id", "id_a").join(right.withColumnRenamed("customer_id", "id_b"), keys)
        return joined.where("id_a <> id_b").select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), F.lit(reason).alias("reason"))

    names = named.select("first_name", "last_name").distinct()
    places = F.sequence(F.lit(1), F.char_length("last_name"))
    shortened = F.transform(places, lambda i: F.concat(F.substring("last_name", F.lit(1), i - 1), F.substring("last_name", i + 1, F.char_length("last_name"))))
    filed = names.withColumn("file", F.explode(F.array_distinct(F.array_append(shortened, F.col("last_name")))))
    close = filed.join(filed.withColumnRenamed("last_name", "other"), ["first_name", "file"])
    close = close.where(F.levenshtein("last_name", "other") <= 1).select("first_name", "last_name", "other").distinct()
    similar = named.join(close, ["first_name", "last_name"]).drop("last_name").withColumnRenamed("other", "last_name")

    found = pairs(mail, mail, ["email"], "email").union(pairs(similar, named, ["first_name", "last_name"], "name"))
    found = found.groupBy("id_a", "id_b").agg(F.bool_or(F.col("reason") == "email").alias("same_email"), F.bool_or(F.col("reason") == "name").alias("similar_name"))
    cities = rows.where(F.col("city").isNotNull()).groupBy("customer_id").agg(F.collect_set("city").alias("cities"))
    a, b = (cities.select(F.col("customer_id").alias(f"id_{x}"), F.col("cities").alias(x)) for x in "ab")
    same_city = F.coalesce(F.arrays_overlap("a", "b"), F.lit(False)).alias("same_city")
    return found.join(a, "id_a", "left").join(b, "id_b", "left").select("id_a", "id_b", "same_email", "similar_name", same_city)
