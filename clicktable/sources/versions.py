"""Versioned outputs with atomic publishing.

A writer stages data in a hidden draft directory, renames it to ``version-<number>`` and then adds a manifest.
Readers use the highest version with a manifest, so a rerun replaces the previous result atomically and a failed
run leaves it in place. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktable.session import run_concurrently
from clicktable.sources.changes import apply_upserts
from clicktable.sources.storage import Location

_PREFIX = "version-"
_MANIFEST = "manifest.json"

# Maximum number of earlier versions that an incrementally stored table can depend on.
MAX_CHAIN_LENGTH = 16


@dataclass
class Version:
    """A set of tables and files published together. ``number`` is None for a draft.

    ``builds_on`` maps each incrementally stored table to its key columns and the earlier versions it depends on.
    """

    folder: Location
    number: int | None = None
    details: dict = field(default_factory=dict)
    schemas: dict = field(default_factory=dict)
    builds_on: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def write(self, **tables: DataFrame) -> None:
        """Add Parquet tables to a draft."""
        self._declare(tables)
        writes = [
            partial(df.write.parquet, self.path(name)) for name, df in tables.items()
        ]
        run_concurrently(self.folder.spark, *writes)

    def write_parts(
        self, df: DataFrame, partition_column: Column, table_names: Sequence[str]
    ) -> None:
        """Write ``table_names`` to a draft in one pass, routing each row to the table named by ``partition_column``."""
        self._declare(dict.fromkeys(table_names, df))
        df.withColumn("part", partition_column).write.mode("append").partitionBy(
            "part"
        ).parquet(str(self.folder))
        for name in table_names:
            partition_dir = self.folder / f"part={name}"
            if partition_dir.exists():
                partition_dir.rename_to(self.folder / name)
            else:
                df.limit(0).write.parquet(self.path(name))

    def _declare(self, tables: Mapping[str, DataFrame]) -> None:
        if self.number is not None:
            raise ValueError("a published version cannot be changed")
        self.schemas.update(
            {name: df.schema.jsonValue() for name, df in tables.items()}
        )

    def read(self, name: str) -> DataFrame:
        """Read the full table, merging any incremental changes into its base."""
        reader = self.folder.spark.read.schema(StructType.fromJson(self.schemas[name]))
        chain = self.builds_on.get(name, {"keys": [], "versions": []})
        version_dirs = [
            *(
                self.folder.parent / _folder_name(number)
                for number in chain["versions"]
            ),
            self.folder,
        ]
        base_df, *changes = (
            reader.parquet(str(version_dir / name)) for version_dir in version_dirs
        )
        return apply_upserts(base_df, changes, chain["keys"])


class VersionStore:
    """A directory of numbered versions.

    ``keep`` limits how many versions published by this instance are retained. Versions from earlier runs are
    never deleted. With ``write_changes``, the oldest ``MAX_CHAIN_LENGTH`` retained versions may no longer be
    readable themselves and serve only as dependencies of later versions.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("keep at least one version")
        self.folder = Location(spark, path)
        self.keep = keep
        self._published: list[Location] = []

    def draft(self) -> Version:
        """Create an empty draft that is hidden from readers until published."""
        return Version(self.folder / f"_draft-{uuid.uuid4().hex}")

    def write_changes(
        self, draft: Version, name: str, updates_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Write ``updates_df`` to ``draft`` as upserts on top of the latest version of the table.

        Only the changed rows are written, unless the version chain exceeds ``MAX_CHAIN_LENGTH``, in which case
        a full snapshot is written.
        """
        if self.keep is not None and self.keep <= MAX_CHAIN_LENGTH:
            raise ValueError(
                f"a store of changes must keep more than {MAX_CHAIN_LENGTH} versions"
            )
        if latest_version := self.latest():
            chain = [
                *latest_version.builds_on.get(name, {}).get("versions", []),
                latest_version.number,
            ]
            if len(chain) > MAX_CHAIN_LENGTH:
                updates_df = apply_upserts(
                    latest_version.read(name), [updates_df], keys
                )
            else:
                draft.builds_on[name] = {"keys": list(keys), "versions": chain}
        draft.write(**{name: updates_df})

    def publish(self, draft: Version, **details) -> Version:
        """Publish ``draft`` as the latest version, recording ``details`` in its manifest."""
        details = draft.details | details
        manifest = {
            "details": details,
            "schemas": draft.schemas,
            "builds_on": draft.builds_on,
        }
        (draft.folder / f"_{_MANIFEST}").write(json.dumps(manifest))
        number = max(self._numbers(), default=0) + 1
        target = self._location(number)
        draft.folder.rename_to(target)
        # Commit by renaming the manifest: directory renames are not atomic on object stores, but a single file
        # appears atomically on any file system.
        (target / f"_{_MANIFEST}").rename_to(target / _MANIFEST)
        self._published.append(target)
        while self.keep is not None and len(self._published) > self.keep:
            self._published.pop(0).discard()
        return Version(target, number, **manifest)

    def save(self, tables: dict[str, DataFrame], **details) -> Version:
        """Write ``tables`` and publish them as a single version."""
        draft = self.draft()
        draft.write(**tables)
        return self.publish(draft, **details)

    def versions(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            if (self._location(number) / _MANIFEST).exists():
                yield self.version(number)

    def version(self, number: int) -> Version:
        version_dir = self._location(number)
        return Version(
            version_dir, number, **json.loads((version_dir / _MANIFEST).read_text())
        )

    def latest(self, **details) -> Version | None:
        """Return the latest published version matching ``details``, or None if there is none."""
        return next(
            (
                version
                for version in self.versions()
                if details.items() <= version.details.items()
            ),
            None,
        )

    def pattern(self, name: str) -> str:
        """Return a glob pattern matching the named table or file across all versions."""
        return str(self.folder / f"{_PREFIX}*" / name)

    def _numbers(self) -> list[int]:
        return [int(name.removeprefix(_PREFIX)) for name in self.folder.names(_PREFIX)]

    def _location(self, number: int) -> Location:
        return self.folder / _folder_name(number)


def _folder_name(number: int) -> str:
    return f"{_PREFIX}{number:06d}"
