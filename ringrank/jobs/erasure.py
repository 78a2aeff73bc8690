"""Apply right-to-be-forgotten requests to a stored copy of the call logs and lead records.

The calls to erase can only be identified from their legs, which are also erased. All tables are
therefore rewritten first and then committed atomically with a single journal record. An erasure
interrupted before the commit leaves the tables unchanged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from ringrank.concurrency import run_concurrently
from ringrank.config import INBOUND, OUTBOUND
from ringrank.operators.joins import lookup_join
from ringrank.operators.leads import IS_CONTACT_TAGGING
from ringrank.sources.literals import create_literal_df
from ringrank.sources.schemas import TABLES
from ringrank.sources.tables import SourceError, Sources
from ringrank.storage.files import Folder
from ringrank.storage.journal import Journal
from ringrank.storage.scratch import ManagedFolder, ScratchFolder

logger = logging.getLogger(__name__)

CALL_ROLES = ("calls", "originators", "dials")
LEAD_ROLES = ("contacts", "lead_sources", "profiles", "visits", "taggings")
REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint, "
    "keys_erased bigint"
)


class PersonalRecords:
    """Versioned store under ``folder`` for the eight tables that contain personal data.

    A version superseded by an erasure is deleted if this instance wrote it. The library never
    deletes data written by another run, so those versions are logged and listed by ``leftovers``.
    The erasure is complete only once the storage owner has deleted them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._journal = Journal(spark, self._folder / "_journal")
        self._own_versions: list[ManagedFolder] = []

    def store(self, sources: Sources) -> None:
        """Replace the store's contents with full copies of the source tables."""
        roles = (*CALL_ROLES, *LEAD_ROLES)
        paths = run_concurrently(
            self._spark, lambda role: self._write(role, sources[role]), roles
        )
        self._change_over(dict(zip(roles, paths, strict=True)))

    def read(self, role: str) -> DataFrame:
        """Read the current version of a table."""
        versions = self._journal.read()
        if role not in versions:
            raise SourceError(f"{self._folder.path} holds no table in the role {role}")
        return self._spark.read.schema(TABLES[role].schema).parquet(
            self._folder / versions[role]
        )

    def erase(self, requests_df: DataFrame) -> DataFrame:
        """Erase the contacts whose ``contact_id`` is in ``requests_df``, and all their calls.

        All rows of an erased call are deleted, even those that reference other parties. Tables with
        no matching rows are not rewritten. Returns each table's row counts and erased key count.
        """
        versions, counts = self._journal.read(), {}
        with ScratchFolder(self._spark) as scratch:
            contact_ids_df = scratch.keep(requests_df.select("contact_id").distinct())
            call_ids_df = scratch.keep(self._calls_with(contact_ids_df))

            def erase_from_table(role: str) -> None:
                key = TABLES[role].key
                ids_df = call_ids_df if role in CALL_ROLES else contact_ids_df
                erase_keys_df = ids_df.toDF(key).withColumn("listed", lit(True))
                flagged_df = lookup_join(self.read(role), erase_keys_df, key, "left")
                predicate = (
                    f"listed AND {IS_CONTACT_TAGGING}"
                    if role == "taggings"
                    else "listed"
                )
                erased_counts = (
                    flagged_df.filter(predicate)
                    .agg(count("*"), count_distinct(key))
                    .first()
                )
                counts[role] = (self.read(role).count(), *erased_counts)
                if erased_counts[0]:
                    retained_df = flagged_df.filter(f"({predicate}) IS NOT TRUE")
                    versions[role] = self._write(role, retained_df.drop("listed"))

            run_concurrently(self._spark, erase_from_table, (*CALL_ROLES, *LEAD_ROLES))
        self._change_over(versions)
        report = [
            (
                TABLES[role].name,
                rows_before,
                rows_erased,
                self.read(role).count(),
                keys_erased,
            )
            for role, (rows_before, rows_erased, keys_erased) in sorted(counts.items())
        ]
        return create_literal_df(self._spark, report, REPORT_SCHEMA)

    def leftovers(self) -> list[str]:
        """List the folders of stale table versions, which may still contain erased rows."""
        current_paths = self._journal.read().values()
        all_paths = (
            path
            for role in TABLES
            for path in self._folder.find(f"{TABLES[role].name}/*")
        )
        return [self._folder / path for path in all_paths if path not in current_paths]

    def _calls_with(self, contact_ids_df: DataFrame) -> DataFrame:
        """Return the ids of calls whose external party may be one of the given contacts.

        Staff ids can collide with contact ids, so matches on the staff side of a call are ignored.
        """

        def find_matching_legs(
            role: str, party_column: str, staff_call_type: int
        ) -> DataFrame:
            legs_df = self.read(role).selectExpr(
                "v_call_log_id AS id", f"{party_column} AS contact_id"
            )
            return lookup_join(legs_df, contact_ids_df, "contact_id").selectExpr(
                "id", f"{staff_call_type} AS exempt"
            )

        matches_df = find_matching_legs("originators", "originator_id", OUTBOUND)
        matches_df = matches_df.union(
            find_matching_legs("dials", "dialed_id", INBOUND)
        ).distinct()
        call_types_df = self.read("calls").select("id", "call_type").distinct()
        external_matches_df = matches_df.join(call_types_df, "id", "left").filter(
            "call_type IS DISTINCT FROM exempt"
        )
        return external_matches_df.select("id").distinct()

    def _write(self, role: str, df: DataFrame) -> str:
        version = ManagedFolder(self._spark, self._folder / TABLES[role].name)
        self._own_versions.append(version)
        df.write.parquet(version.path, mode="append")
        return version.path.removeprefix(f"{self._folder.path}/")

    def _change_over(self, versions: dict[str, str]) -> None:
        if versions != self._journal.read():
            self._journal.append(versions)
        current_paths = {self._folder / path for path in versions.values()}
        for version in [
            owned for owned in self._own_versions if owned.path not in current_paths
        ]:
            version.remove()
            self._own_versions.remove(version)
        if stale_paths := self.leftovers():
            logger.warning(
                "erased rows remain until these are removed: %s", ", ".join(stale_paths)
            )
