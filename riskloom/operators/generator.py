"""Synthetic loan applications, generated as a distributed table.

Every field of row ``seq`` is drawn from a 64-bit hash of (seed, seq, field),
so a row depends only on its position and the seed: the same ``n`` and seed
give the same rows for any partitioning, and ``spark.range`` spreads the work
over all executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schema import APPLICATION_FIELDS

# Intake domains of the traffic producer: inclusive integer ranges, rates in
# hundredths, and the category levels in the producer's order.
INTEGER_RANGES = {
    "Age": (21, 70),
    "Income": (30000, 150000),
    "LoanAmount": (5000, 50000),
    "CreditScore": (300, 850),
    "MonthsEmployed": (0, 360),
    "NumCreditLines": (1, 10),
    "Default": (0, 1),
}
HUNDREDTHS_RANGES = {"InterestRate": (250, 2500), "DTIRatio": (10, 80)}
LOAN_TERMS = (12, 24, 36, 48, 60)
LEVELS = {
    "Education": ("High School", "Bachelor's", "Master's", "PhD"),
    "EmploymentType": ("Full-time", "Part-time", "Unemployed"),
    "MaritalStatus": ("Single", "Married", "Divorced"),
    "HasMortgage": ("Yes", "No"),
    "HasDependents": ("Yes", "No"),
    "LoanPurpose": ("Home", "Auto", "Other"),
    "HasCoSigner": ("Yes", "No"),
}
LOAN_ID_NUMBERS = (1000, 9999)
LOAN_ID_LETTERS = 26


def _draw(seed: int, field: int, size: int) -> Column:
    """Uniform integer in [0, size) for the current row and ``field``."""
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col("seq"), F.lit(field)), F.lit(size))


def _pick(values: tuple, seed: int, field: int) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, field, len(values)) + 1).cast("int"))


def generate_applications(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` applications: ``seq`` 0 to n-1 and the 18 typed fields, none null."""
    lo_id, hi_id = LOAN_ID_NUMBERS
    cols = {
        "LoanID": F.concat((_draw(seed, 0, hi_id - lo_id + 1) + lo_id).cast("string"), F.lit("-"),
                           F.char((_draw(seed, 1, LOAN_ID_LETTERS) + 65).cast("bigint"))),
    }
    for i, name in enumerate(APPLICATION_FIELDS[1:], start=2):
        if name in INTEGER_RANGES:
            lo, hi = INTEGER_RANGES[name]
            cols[name] = (_draw(seed, i, hi - lo + 1) + lo).cast("int")
        elif name in HUNDREDTHS_RANGES:
            lo, hi = HUNDREDTHS_RANGES[name]
            cols[name] = ((_draw(seed, i, hi - lo + 1) + lo).cast("double") / 100.0)
        elif name == "LoanTerm":
            cols[name] = _pick(LOAN_TERMS, seed, i).cast("int")
        else:
            cols[name] = _pick(LEVELS[name], seed, i)
    base = spark.range(n).select(F.col("id").alias("seq"))
    return base.select("seq", *[cols[c].alias(c) for c in APPLICATION_FIELDS])
