"""Record schemas and the roles of the application fields.

An application record has 18 fields. Seven are categorical, nine numeric,
``Default`` is the target and ``LoanID`` is an identifier that is neither
unique nor used by the model. ``seq`` is the source position of a record; it
stands in for the arrival order that a message broker or store would keep.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Categorical fields in model order. The first four are required: a row whose
# value is null (or unseen when scoring) is dropped. The last three are
# optional: a null becomes the level ``Unknown``.
REQUIRED_CATEGORICALS = ("Education", "EmploymentType", "MaritalStatus", "HasMortgage")
OPTIONAL_CATEGORICALS = ("HasDependents", "LoanPurpose", "HasCoSigner")
CATEGORICALS = REQUIRED_CATEGORICALS + OPTIONAL_CATEGORICALS

# Numeric fields in record order; nulls and NaN are replaced by the column mean.
INTEGER_NUMERICS = ("Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed", "NumCreditLines", "LoanTerm")
DOUBLE_NUMERICS = ("InterestRate", "DTIRatio")
NUMERICS = ("Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed", "NumCreditLines",
            "InterestRate", "LoanTerm", "DTIRatio")

TARGET = "Default"
UNKNOWN_LEVEL = "Unknown"
MISSING_LABEL = -1

# The 18 application fields in record order.
APPLICATION_FIELDS = ("LoanID", "Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed",
                      "NumCreditLines", "InterestRate", "LoanTerm", "DTIRatio", "Education",
                      "EmploymentType", "MaritalStatus", "HasMortgage", "HasDependents",
                      "LoanPurpose", "HasCoSigner", "Default")

# The 17 fields the model reads, in model order, then the target.
MODEL_FIELDS = CATEGORICALS + NUMERICS + (TARGET,)


def field_type(name: str) -> T.DataType:
    if name in DOUBLE_NUMERICS:
        return T.DoubleType()
    if name in INTEGER_NUMERICS or name == TARGET:
        return T.IntegerType()
    return T.StringType()


APPLICATION_SCHEMA = T.StructType([T.StructField(n, field_type(n), True) for n in APPLICATION_FIELDS])

APPLICATION_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in APPLICATION_SCHEMA.fields)

# A scored application as the prediction log stores it (without the store key).
PREDICTION_FIELDS = ("seq",) + APPLICATION_FIELDS + ("prediction",)

PREDICTION_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), False)]
    + list(APPLICATION_SCHEMA.fields)
    + [T.StructField("prediction", T.IntegerType(), True)]
)

HISTORY_SCHEMA = T.StructType([T.StructField("seq", T.LongType(), False)] + list(APPLICATION_SCHEMA.fields))

MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
])

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns play which role in preprocessing.

    The loan schema is the default; any table with the same roles works.
    """

    required_categoricals: tuple[str, ...] = REQUIRED_CATEGORICALS
    optional_categoricals: tuple[str, ...] = OPTIONAL_CATEGORICALS
    numerics: tuple[str, ...] = NUMERICS
    target: str = TARGET
    unknown_level: str = UNKNOWN_LEVEL
    missing_label: int = MISSING_LABEL
    integer_numerics: tuple[str, ...] = field(default=INTEGER_NUMERICS)

    @property
    def categoricals(self) -> tuple[str, ...]:
        return self.required_categoricals + self.optional_categoricals

    @property
    def model_fields(self) -> tuple[str, ...]:
        return self.categoricals + self.numerics + (self.target,)


DEFAULT_SPEC = FeatureSpec()
