"""Parquet tables with atomic commits, for merges and streaming sinks.

Overwriting a directory loses the table if the job fails midway, and the job cannot read from the
directory it overwrites. Instead, new rows are written to a new directory, and a small versioned
commit file lists the directories that make up the table. The commit also records input progress,
which makes retries idempotent. A table supports only one writer at a time.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from reelmart.operators.sieve import sift_for, sift_out
from reelmart.schema import conform_to_schema
from reelmart.sources.files import Location, ManagedDirectory
from reelmart.sources.folders import write_parquet
from reelmart.sources.scratch import materialize

# After this many appends, a shard is compacted into a single directory.
MAX_FOLDERS_PER_SHARD = 32

# Each task may write one file per shard. Above this many shards, rows are shuffled by shard first.
_MAX_FILES_PER_TASK = 8

_SHARD = "shard"
_UNSHARDED = "0"


def key_range_shard_expr(key: str) -> str:
    """Return a ``shard_by`` expression that groups keys into ranges of 2**24 consecutive values.

    Changes to recent keys then touch few shards. Shard numbers wrap around at 1024, so sparse keys
    cannot each create their own directory.
    """
    return f"pmod(shiftright({key}, 24), 1024)"


class SnapshotTable:
    """A table with snapshot isolation: readers never see a partially applied change.

    ``shard_by`` is a SQL expression that maps each row to a low-cardinality integer. A change
    rewrites only the shards it deletes rows from. An existing table can be opened by path alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        shard_by: str = _UNSHARDED,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._written: list[ManagedDirectory] = []
        commits = (self._root / "commits").names()
        if commits:
            self._head = (self._root / "commits" / commits[-1]).read_json()
        elif schema is None:
            raise FileNotFoundError(f"no table has been committed in {path}")
        else:
            metadata = {"schema": schema.jsonValue(), "shard_by": shard_by}
            self._head = {"version": 0, **metadata, "folders": {}, "progress": {}}
        self.path = self._root.path
        self.schema = StructType.fromJson(self._head["schema"])

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table with at least one commit exists at ``path``."""
        return bool(Location(spark, f"{path}/commits").names())

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._head["version"]

    @property
    def progress(self) -> dict:
        """The progress metadata the writer recorded with its commits."""
        return dict(self._head["progress"])

    @property
    def shards(self) -> list[int]:
        """The non-empty shards."""
        return sorted(map(int, self._head["folders"]))

    def shards_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct shards that ``rows`` map to."""
        if self._head["shard_by"] == _UNSHARDED:
            return [0]
        shard_rows = rows.select(expr(self._head["shard_by"])).distinct().collect()
        return sorted(shard for (shard,) in shard_rows)

    def read(self, shards: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given shards."""
        paths = [
            f"{self.path}/{dir_name}/{_SHARD}={shard}"
            for shard in (self.shards if shards is None else shards)
            for dir_name in self._folders(shard)
        ]
        if not paths:
            return conform_to_schema(self._spark.range(1).select(), self.schema).limit(
                0
            )
        return self._spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self, rows: DataFrame, shards: Collection[int] | None = None, **progress
    ) -> None:
        """Overwrite the table, or only the given shards, with ``rows`` and record ``progress``."""
        if shards is None:
            self._commit(self._write(rows, self.shards_of(rows)), self.shards, progress)
        else:
            self._commit(self._write(rows, shards), shards, progress)

    def append(
        self, rows: DataFrame, shards: Collection[int] | None = None, **progress
    ) -> None:
        """Append ``rows`` to the table. Passing their ``shards`` avoids an extra Spark job."""
        self._add(rows, self.shards_of(rows) if shards is None else shards, progress)

    def exchange(
        self, old: DataFrame, new: DataFrame, key: Sequence[str], **progress
    ) -> None:
        """Delete the ``old`` rows, matched on ``key``, and insert the ``new`` rows in one commit.

        Other rows in the shards of ``old`` are copied as is, with little shuffling unless ``old``
        has tens of millions of rows. No other files are touched. Both inputs are read repeatedly.
        """
        self._add(
            new, self.shards_of(new), progress, self.shards_of(old), old.select(*key)
        )

    def upsert(self, rows: DataFrame, key: str) -> None:
        """Upsert ``rows`` on ``key``, which must determine the shard."""
        self.exchange(materialize(self.matching(rows, key).select(key)), rows, [key])

    def matching(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the stored rows that match ``rows`` on ``key``, which must determine the shard."""
        return sift_for(self.read(self.shards_of(rows)), rows.select(key))

    def _add(
        self,
        rows: DataFrame,
        shards: Collection[int],
        progress: dict,
        shards_with_deletes: Collection[int] = (),
        delete_keys_df: DataFrame | None = None,
    ) -> None:
        to_compact = (
            s for s in shards if len(self._folders(s)) >= MAX_FOLDERS_PER_SHARD
        )
        to_rewrite = {*shards_with_deletes, *to_compact}
        retained_df = (
            sift_out(self.read(to_rewrite), delete_keys_df)
            if shards_with_deletes
            else self.read(to_rewrite)
        )
        self._commit(self._write(rows, shards, retained_df), to_rewrite, progress)

    def _folders(self, shard: int) -> list[str]:
        return list(self._head["folders"].get(str(shard), []))

    def _write(
        self,
        rows: DataFrame,
        shards: Collection[int],
        retained_df: DataFrame | None = None,
    ) -> ManagedDirectory:
        columns = [*self.schema.names, expr(self._head["shard_by"]).alias(_SHARD)]
        rows = conform_to_schema(rows, self.schema).select(columns)
        if len(shards) > _MAX_FILES_PER_TASK:
            rows = rows.hint("rebalance", _SHARD)
        if retained_df is not None:
            rows = rows.union(retained_df.select(columns))
        data_dir = ManagedDirectory(self._root, "rows")
        write_parquet(rows, data_dir.path, _SHARD)
        self._written.append(data_dir)
        return data_dir

    def _commit(
        self,
        data_dir: ManagedDirectory,
        replaced_shards: Collection[int],
        progress: dict,
    ) -> None:
        previous_dirs = self._head["folders"]
        shard_dirs = {
            str(s): self._folders(s) for s in self.shards if s not in replaced_shards
        }
        for name in data_dir.names():
            shard_dirs.setdefault(name.removeprefix(f"{_SHARD}="), []).append(
                data_dir.name
            )
        commit = {
            **self._head,
            "version": self.version + 1,
            "folders": shard_dirs,
            "progress": {**self.progress, **progress},
        }
        (self._root / "commits" / f"{commit['version']:012d}.json").create_json(commit)
        self._head = commit
        self._remove_own_folders(keep=[*previous_dirs.values(), *shard_dirs.values()])

    def _remove_own_folders(self, keep: list[list[str]]) -> None:
        """Delete directories this instance wrote that neither of the last two commits references.

        The previous snapshot is retained because readers may be one commit behind.
        """
        in_use = {name for names in keep for name in names}
        for data_dir in [
            data_dir for data_dir in self._written if data_dir.name not in in_use
        ]:
            data_dir.remove()
            self._written.remove(data_dir)
