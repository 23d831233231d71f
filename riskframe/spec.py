"""Record specification: field names, types, defaults and feature roles.

A :class:`RecordSpec` describes one kind of record that flows through the
library: how its columns are called in uploaded CSV files, how they are
called once typed, which Spark type each carries, the default a field takes
when a file's header lacks its column, and which fields feed the model.
Every operator takes the spec as a parameter; :data:`HEART` is the preset for
cardiac patient records.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    """One record field."""

    csv_name: str
    name: str
    kind: str  # "int", "double" or "text"
    default: object
    role: str  # "numeric", "categorical" or "label"

    @property
    def spark_type(self) -> T.DataType:
        return {"int": T.IntegerType(), "double": T.DoubleType(), "text": T.StringType()}[self.kind]

    @property
    def is_number(self) -> bool:
        return self.kind in ("int", "double")


@dataclass(frozen=True)
class RecordSpec:
    """An ordered set of fields plus the label's positive and negative names."""

    fields: tuple[Field, ...]
    label: str
    positive_label: str = "riesgo"
    negative_label: str = "sin_riesgo"
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def csv_names(self) -> list[str]:
        return [f.csv_name for f in self.fields]

    @property
    def rename_map(self) -> dict[str, str]:
        return {f.csv_name: f.name for f in self.fields}

    @property
    def numeric_fields(self) -> list[Field]:
        return [f for f in self.fields if f.role == "numeric"]

    @property
    def categorical_fields(self) -> list[Field]:
        return [f for f in self.fields if f.role == "categorical"]

    @property
    def number_fields(self) -> list[Field]:
        """Fields parsed as numbers, the label included."""
        return [f for f in self.fields if f.is_number]

    def by_name(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.spark_type.simpleString()}" for f in self.fields)


# The twelve fields of a cardiac patient record, in file order:
# CSV header name, record name, type, default when the header lacks the column, role.
HEART = RecordSpec(
    fields=(
        Field("Age", "age", "int", 0, "numeric"),
        Field("Sex", "sex", "text", "", "categorical"),
        Field("ChestPainType", "chest_pain_type", "text", "", "categorical"),
        Field("RestingBP", "resting_bp", "int", 0, "numeric"),
        Field("Cholesterol", "cholesterol", "int", 0, "numeric"),
        Field("FastingBS", "fasting_bs", "int", 0, "numeric"),
        Field("RestingECG", "resting_ecg", "text", "", "categorical"),
        Field("MaxHR", "max_hr", "int", 0, "numeric"),
        Field("ExerciseAngina", "exercise_angina", "text", "", "categorical"),
        Field("Oldpeak", "oldpeak", "double", 0.0, "numeric"),
        Field("ST_Slope", "st_slope", "text", "", "categorical"),
        Field("HeartDisease", "heart_disease", "int", -1, "label"),
    ),
    label="heart_disease",
)

# Clinical fields averaged over the newest alerts.
ALERT_MEAN_FIELDS = ["age", "resting_bp", "cholesterol", "max_hr", "oldpeak"]

# Stored prediction document: the record, then the score columns.
PREDICTION_SCHEMA = T.StructType(
    [T.StructField("record_id", T.StringType(), True)]
    + list(HEART.schema.fields)
    + [
        T.StructField("probability", T.DoubleType(), True),
        T.StructField("prediction", T.DoubleType(), True),
        T.StructField("prediction_label", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)
