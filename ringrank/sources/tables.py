"""Lazily read a job's input tables and validate them against their declared schemas."""

from __future__ import annotations

import dataclasses
import hashlib
from collections.abc import Mapping
from itertools import chain
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ringrank.concurrency import run_concurrently
from ringrank.config import DEFAULT_RULES, Rules
from ringrank.functions.columns import named
from ringrank.operators.joins import skew_join
from ringrank.sources.schemas import (
    TABLES_BY_ROLE,
    TABLES,
    column_names,
    parse_column_types,
)
from ringrank.storage.files import Folder

# Most recently inferred schema for each path, as (table version, column types).
_schema_cache: dict[str, tuple[str, dict[str, str]]] = {}


class SourceError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


@dataclasses.dataclass(frozen=True)
class Sources:
    """A job's input table locations and the rules used to process them.

    ``sources["calls"]`` reads ``<folder>/v_call_logs.parquet``; ``schemas.TABLES_BY_ROLE`` lists
    all roles. Each table is validated on first read, because applying the declared schema alone
    would silently fill missing columns with nulls. Use ``replace`` to override a role with another
    DataFrame, such as a daily load.

    Attributes:
        locations: Catalog names (such as ``crm.contacts``) or Parquet paths for roles stored
            outside ``folder``. A location is treated as a path if it contains a slash.
        resolved_calls: The call facts, once ``share_call_facts`` has computed them.
    """

    spark: SparkSession
    folder: str | PathLike | None = None
    rules: Rules = DEFAULT_RULES
    locations: Mapping[str, str] = dataclasses.field(default_factory=dict)
    replacements: Mapping[str, DataFrame] = dataclasses.field(default_factory=dict)
    resolved_calls: DataFrame | None = None
    _verified: set[tuple[str, str]] = dataclasses.field(default_factory=set, repr=False)

    def __post_init__(self) -> None:
        unknown_roles = sorted(
            {*self.locations, *self.replacements} - TABLES_BY_ROLE.keys()
        )
        if unknown_roles:
            raise SourceError(
                f"unknown table roles {unknown_roles}; expected some of {list(TABLES_BY_ROLE)}"
            )

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> Sources:
        """Return a ``Sources`` unchanged, or create one from a directory with the default rules."""
        return location if isinstance(location, cls) else cls(spark, location)

    def __getitem__(self, role: str) -> DataFrame:
        """Return the DataFrame for ``role``.

        Raises:
            SourceError: If the table is missing or has a missing or mistyped column.
        """
        df = self._read(role)
        if role != "contacts" or not self._has_statuses:
            return df
        statuses = self["statuses"].groupBy(*named(contact_status_id="id"))
        statuses = statuses.agg(*named(contact_status="min(name)"))
        contacts_df = skew_join(
            df.drop("contact_status"), statuses, "contact_status_id", "left"
        )
        return contacts_df.select(*column_names(TABLES[role].schema))

    def replace(self, **tables: DataFrame) -> Sources:
        """Return a copy with the named roles overridden by the given DataFrames."""
        replacements = {**self.replacements, **tables}
        return dataclasses.replace(self, replacements=replacements, resolved_calls=None)

    def with_rules(self, **overrides: object) -> Sources:
        """Return sources for the same tables with the given rule fields overridden."""
        rules = dataclasses.replace(self.rules, **overrides)
        if rules == self.rules:
            return self
        return dataclasses.replace(self, rules=rules, resolved_calls=None)

    def verify(self, *roles: str) -> None:
        """Validate the stored tables for ``roles`` (default: all) against their declared schemas.

        Raises:
            SourceError: If validation fails. The message lists every missing table and every
                missing or mistyped column.
        """

        def get_validation_errors(role: str) -> list[str]:
            try:
                self._read(role)
            except SourceError as error:
                return [str(error)]
            return []

        errors = list(
            chain.from_iterable(
                run_concurrently(self.spark, get_validation_errors, roles or TABLES)
            )
        )
        if errors:
            raise SourceError("; ".join(errors))

    def fingerprint(self, *roles: str) -> str:
        """Return a hash of the given tables' sources and file metadata."""

        def get_signature(role: str) -> str:
            df = self._read(role)
            if role in self.replacements:
                return f"{df.semanticHash()} {_hash_file_names(df)}"
            location = self._location(role)
            return (
                _get_table_version(df, location)
                if "/" in location
                else location + _hash_file_names(df)
            )

        return _digest(" ".join(map(get_signature, roles)))

    @property
    def _has_statuses(self) -> bool:
        return "statuses" in self.locations or "statuses" in self.replacements

    def _location(self, role: str) -> str:
        if role in self.locations:
            return str(self.locations[role])
        if self.folder is None:
            raise SourceError(f"no table is given for the role {role}")
        return f"{str(self.folder).rstrip('/')}/{TABLES_BY_ROLE[role].name}.parquet"

    def _read(self, role: str) -> DataFrame:
        if role in self.replacements:
            return self.replacements[role]
        location, schema = self._location(role), TABLES_BY_ROLE[role].schema
        label = self.locations.get(role, TABLES_BY_ROLE[role].name)
        if role == "contacts" and self._has_statuses:
            schema = schema.replace("contact_status string, ", "")
        if "/" in location and (location, schema) in self._verified:
            return self.spark.read.schema(schema).parquet(location)
        try:
            df, actual_types = _open(self.spark, location, schema)
        except AnalysisException as error:
            reason = f"{error.getCondition()} for {location}"
            raise SourceError(
                f"table {label} is missing or unreadable ({reason})"
            ) from None
        errors = [
            f"column {label}.{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
            for name, expected_type in parse_column_types(schema).items()
            if actual_types.get(name) != expected_type
        ]
        if errors:
            raise SourceError("; ".join(errors))
        self._verified.add((location, schema))
        return df if "/" in location else df.select(*column_names(schema))


def _open(
    spark: SparkSession, location: str, schema: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return a table and its stored column types, inferring Parquet schemas once per version."""
    if "/" not in location:
        df = spark.table(location)
        return df, _get_column_types(df)
    df = spark.read.schema(schema).parquet(location)
    version = _get_table_version(df, location)
    if location not in _schema_cache or _schema_cache[location][0] != version:
        _schema_cache[location] = version, _get_column_types(
            spark.read.parquet(location)
        )
    return df, _schema_cache[location][1]


def _get_column_types(df: DataFrame) -> dict[str, str]:
    return {name.lower(): dtype for name, dtype in df.dtypes}


def _get_table_version(df: DataFrame, path: str) -> str:
    return f"{_hash_file_names(df)} {Folder(df.sparkSession, path).last_change()}"


def _hash_file_names(df: DataFrame) -> str:
    """Hash the input file names, concatenating them in the JVM to avoid a Py4J call per file."""
    predef = getattr(df.sparkSession._jvm, "scala.Predef")
    return _digest(predef.genericWrapArray(df._jdf.inputFiles()).mkString(" "))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# Input accepted by every query: a directory of tables or a preconfigured ``Sources``.
Location = str | PathLike | Sources
