"""Fitted encoders that convert feature mart columns into numeric model inputs."""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from enum import StrEnum
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from riskmart.functions.expressions import array_of, quote_identifier
from riskmart.functions.numbers import double_literal, finite_or_null
from riskmart.operators import categories, medians
from riskmart.schema import BOOLEAN, CATEGORICAL, NUMERIC, column_class, feature_columns
from riskmart.session import concurrently, pin
from riskmart.sources.files import Location

_DICTIONARY = "feature string, category string, code int, row_count bigint"


class FeatureKind(StrEnum):
    """How a model interprets an encoded column."""

    NUMBER = "number"
    CATEGORY = "category"
    ONE_HOT = "one-hot"


@dataclass(frozen=True)
class EncodingRule:
    """Encoding specification for a single column.

    Attributes:
        name: Column name, unchanged by encoding.
        data_type: Data type of the encoded column.
        is_text: Whether values are looked up in the category dictionary.
        kind: Whether the result is an ordered number, an unordered category or a one-hot index.
        size: Number of codes in an unordered column.
        null_as: Fill value for missing values.
        unseen_code: Code assigned to categories that are not in the dictionary.
        scale: Divisor used to scale numeric values.
    """

    name: str
    data_type: str
    is_text: bool = False
    kind: FeatureKind = FeatureKind.NUMBER
    size: int = 0
    null_as: float | str | None = None
    unseen_code: int | None = None
    scale: float | None = None

    def encoded(self) -> str:
        """Return the SQL encoding expression. Category codes must already have been looked up."""
        input_col = quote_identifier(self.name)
        code_col = quote_identifier(f"{self.name}_code")
        if self.is_text and self.unseen_code is not None:
            return f"coalesce({code_col}, nvl2({input_col}, {self.unseen_code}, NULL))"
        if self.is_text:
            return code_col
        value = finite_or_null(f"{self.data_type}({input_col})")
        if self.null_as is not None:
            value = (
                f"coalesce({value}, {self.data_type}({double_literal(self.null_as)}))"
            )
        return (
            value if self.scale is None else f"{value} / {double_literal(self.scale)}"
        )


@dataclass(frozen=True)
class Encoder:
    """Feature encoder with one rule per feature, in model input order, and a category dictionary."""

    rules: tuple[EncodingRule, ...]
    dictionary: DataFrame | None = None

    @property
    def names(self) -> list[str]:
        """Feature names, in model input order."""
        return [rule.name for rule in self.rules]

    @property
    def slot_count(self) -> int:
        """Length of the combined indicator vector for all one-hot columns."""
        return sum(rule.size for rule in self.of_kind(FeatureKind.ONE_HOT))

    def of_kind(self, kind: FeatureKind) -> list[EncodingRule]:
        """Return the rules of the given kind, preserving order."""
        return [rule for rule in self.rules if rule.kind == kind]

    def only(self, names: Collection[str]) -> "Encoder":
        """Return an encoder restricted to the given features."""
        return Encoder(
            tuple(rule for rule in self.rules if rule.name in names), self.dictionary
        )

    def encode(self, cases: DataFrame) -> DataFrame:
        """Replace each feature with its encoded value, leaving other columns unchanged."""
        category_exprs = {
            r.name: categories.as_text(r.name, r.null_as)
            for r in self.rules
            if r.is_text
        }
        encoded_exprs = {
            rule.name: f"{rule.encoded()} AS {quote_identifier(rule.name)}"
            for rule in self.rules
        }
        select_exprs = [
            encoded_exprs.get(name, quote_identifier(name)) for name in cases.columns
        ]
        return categories.look_up_codes(
            cases, self.dictionary, category_exprs
        ).selectExpr(*select_exprs)

    def encoded_schema(self, schema: StructType) -> StructType:
        """Return the output schema of :meth:`encode` for the given input schema."""
        types = {rule.name: DataType.fromDDL(rule.data_type) for rule in self.rules}
        return StructType(
            [StructField(f.name, types.get(f.name, f.dataType)) for f in schema]
        )

    def active_slots(self) -> Column:
        """Return the nonzero indices of an encoded row's indicator vector, in ascending order."""
        rules = self.of_kind(FeatureKind.ONE_HOT)
        offsets = accumulate((rule.size for rule in rules), initial=0)
        slots = array_of(
            f"{quote_identifier(rule.name)} + {offset}"
            for rule, offset in zip(rules, offsets)
        )
        return F.expr(f"array_compact({slots}::ARRAY<INT>)")

    def save(self, directory: Location) -> None:
        """Save the encoder to a new directory."""
        if self.dictionary is not None:
            self.dictionary.write.parquet((directory / "dictionary").path)
        (directory / "rules.json").write_text(
            json.dumps(list(map(asdict, self.rules)), indent=2)
        )

    @classmethod
    def load(cls, directory: Location) -> "Encoder":
        """Load an encoder written by :meth:`save`."""
        rule_dicts = json.loads((directory / "rules.json").read_text())
        rules = tuple(
            EncodingRule(**{**rule, "kind": FeatureKind(rule["kind"])})
            for rule in rule_dicts
        )
        dictionary_dir = directory / "dictionary"
        if not dictionary_dir.exists():
            return cls(rules)
        return cls(
            rules, directory.spark.read.schema(_DICTIONARY).parquet(dictionary_dir.path)
        )


def ordinal_encoder(
    cases: DataFrame, dictionary: DataFrame, number_type: str = "float"
) -> Encoder:
    """Build a compact encoder: categories as ordinal codes, booleans as 0/1, the rest as numbers."""
    rule_factories = {
        NUMERIC: partial(EncodingRule, data_type=number_type),
        BOOLEAN: partial(EncodingRule, data_type="tinyint", null_as=0.0),
        CATEGORICAL: partial(
            EncodingRule,
            data_type="int",
            is_text=True,
            null_as=categories.MISSING_TOKEN,
        ),
    }
    column_classes = {
        field.name: column_class(field.dataType) for field in cases.schema
    }
    rules = (
        rule_factories[column_classes[name]](name) for name in feature_columns(cases)
    )
    return Encoder(tuple(rules), dictionary)


def fit_native(training: DataFrame) -> Encoder:
    """Fit an encoder that treats string columns as unordered categories.

    Rare and unseen categories share one code. Missing values are not imputed.
    """
    categorical_cols = feature_columns(training, CATEGORICAL)
    dictionary = (
        pin(categories.common_category_codes(training, categorical_cols))
        if categorical_cols
        else None
    )
    cardinalities = (
        dict(dictionary.groupBy("feature").count().collect())
        if categorical_cols
        else {}
    )

    def build_rule(name: str) -> EncodingRule:
        if name not in categorical_cols:
            return EncodingRule(name, "double")
        other_code = cardinalities.get(name, 0)
        return EncodingRule(
            name,
            "int",
            True,
            FeatureKind.CATEGORY,
            size=other_code + 1,
            unseen_code=other_code,
        )

    return Encoder(tuple(map(build_rule, feature_columns(training))), dictionary)


def fit_scaling(training: DataFrame, columns: Sequence[str]) -> Encoder:
    """Fit median imputation and scaling by the standard deviation (if nonzero), without centring."""
    return Encoder(
        tuple(
            EncodingRule(
                stats.feature,
                "double",
                null_as=stats.median_value,
                scale=stats.std_value or None,
            )
            for stats in medians.fill_stats(training, columns)
        )
    )


def fit_one_hot(training: DataFrame, columns: Sequence[str]) -> Encoder:
    """Fit a one-hot encoder with one indicator per frequent category and one for all rare ones.

    Nulls are imputed with the mode. Categories not seen in training are encoded as all zeros.
    """
    codes_df = pin(categories.one_hot_codes(categories.frequencies(training, columns)))
    stats_df = codes_df.groupBy("feature").agg(
        F.max("code") + 1, F.max(F.when(F.col("is_mode"), F.col("category")))
    )
    rule_kwargs = {
        name: {"size": size, "null_as": mode} for name, size, mode in stats_df.collect()
    }
    rules = (
        EncodingRule(
            name,
            "int",
            is_text=True,
            kind=FeatureKind.ONE_HOT,
            **rule_kwargs.get(name, {}),
        )
        for name in columns
    )
    return Encoder(tuple(rules), codes_df.drop("is_mode", "is_rare"))


def fit_standard(training: DataFrame) -> Encoder:
    """Fit an encoder that scales numeric and boolean columns and one-hot encodes categorical ones.

    Missing values are imputed. Columns with no training values carry no signal and are excluded.
    """
    scaler, one_hot_encoder = concurrently(
        training.sparkSession,
        [
            partial(fit_scaling, training, feature_columns(training, NUMERIC, BOOLEAN)),
            partial(fit_one_hot, training, feature_columns(training, CATEGORICAL)),
        ],
    )
    rules = (
        rule
        for rule in (*scaler.rules, *one_hot_encoder.rules)
        if rule.null_as is not None
    )
    return Encoder(tuple(rules), one_hot_encoder.dictionary)
