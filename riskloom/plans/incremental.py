"""Keeping a per-applicant history feature table current as input arrives in batches.

Layout under ``root`` (plain files on shared storage), all of it split into buckets:

``state/owners/P``    who holds which credit (SK_ID_CURR, SK_ID_BUREAU), by bucket of the credit
``state/credits/P``   the same rows by bucket of the applicant
``state/months/P``    monthly rows counted per (credit, month, level), by bucket of the credit
``features/P``        rows of the feature table, by bucket of the applicant
``touched/P``         the applicants that a batch touches, and their credits
``versions/V.json``   the parts P that make up version V, and the batches it holds

Applying a batch adds its own part to the state, finds the applicants whose credits it
touches, and recomputes exactly those.  Each step reads only the buckets that the step
before it wrote, so a small batch reads little, however much was received earlier.
Parts of like size are merged as they add up: a row is written again only a few times.

Nothing that readers use is ever changed: the last step puts one small file in place,
and with it the whole batch.  A batch stopped before that step has changed nothing, and
applying it again replaces what it left behind.  A batch that was applied is skipped.

Every statistic is a function of per-(credit, month, level) counts, which add up
across batches, so the result equals a full recomputation over everything received so
far.  Batches are numbered by source, so several streams can feed one table, one
batch at a time.  Files of older versions stay until they are removed by hand.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.balance import APPLICANT, CREDIT, LEVEL, MONTH, balance_groups, dealt

FeatureBuilder = Callable[[DataFrame, DataFrame], DataFrame]

BUCKET = "bucket"
#: The key that buckets each kind of state, and its columns.
_STATE = {
    "owners": (CREDIT, f"{APPLICANT} bigint, {CREDIT} bigint"),
    "credits": (APPLICANT, f"{APPLICANT} bigint, {CREDIT} bigint"),
    "months": (CREDIT, f"{CREDIT} bigint, {MONTH} int, {LEVEL} int, n_rows bigint, n_unknown bigint"),
}
#: So many parts of one size are merged into one of the next size.
MERGED_PARTS = 8


class AppliedBatches:
    """The batches of each source that a version holds: all below a number, and some above it."""

    def __init__(self, below: dict[str, int], others: dict[str, list[int]]):
        self.below, self.others = below, others

    def __contains__(self, batch: tuple[str, int]) -> bool:
        source, number = batch
        return 0 <= number < self.below.get(source, 0) or number in self.others.get(source, [])

    def plus(self, source: str, number: int) -> AppliedBatches:
        others, below = {*self.others.get(source, []), number}, self.below.get(source, 0)
        while below in others:
            others.remove(below)
            below += 1
        return AppliedBatches({**self.below, source: below}, {**self.others, source: sorted(others)})


class HistoryFeatureStore:
    """A stored per-applicant feature table updated batch by batch.

    ``builder(owners, groups)`` computes features for the applicants of
    ``owners`` from counted monthly groups; it must return one row per
    applicant with SK_ID_CURR first.  ``buckets`` counts for a new table only: take
    enough that a bucket fits well into one task.
    """

    def __init__(self, spark: SparkSession, root: str, builder: FeatureBuilder, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.builder = builder
        self.buckets = buckets

    # versions --------------------------------------------------------------
    def _files(self, path: str):
        """A path and its file system."""
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _current(self) -> dict | None:
        """The newest version that was put in place, or None."""
        folder, files = self._files(f"{self.root}/versions")
        names = [one.getPath().getName() for one in files.listStatus(folder)] if files.exists(folder) else []
        numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]
        if not numbers:
            return None
        text = self.spark.read.text(f"{self.root}/versions/{max(numbers)}.json", wholetext=True).first()[0]
        return json.loads(text) | {"number": max(numbers)}

    def _publish(self, number: int, version: dict, applied: AppliedBatches) -> None:
        """Put a version in place by renaming its finished file."""
        text = json.dumps(version | {"below": applied.below, "others": applied.others})
        draft, files = self._files(f"{self.root}/versions/{number}.draft")
        out = files.create(draft, True)
        out.write(bytearray(text.encode()))
        out.close()
        if not files.rename(draft, self._files(f"{self.root}/versions/{number}.json")[0]):
            raise RuntimeError(f"version {number} was written by another run")

    # buckets ---------------------------------------------------------------
    def _write(self, rows: DataFrame, key: str, folder: str, buckets: int) -> list[int]:
        """Write rows by the bucket of their key, replacing the folder; returns the buckets that have rows."""
        path = f"{self.root}/{folder}"
        bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
        placed = rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET)
        placed.write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        hadoop_path, files = self._files(path)
        names = [one.getPath().getName() for one in files.listStatus(hadoop_path)]
        return [int(name.removeprefix(f"{BUCKET}=")) for name in names if name.startswith(f"{BUCKET}=")]

    def _read(self, schema: T.StructType | str, folders: list[str]) -> DataFrame:
        """The rows of some buckets, each given by its folder."""
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _stored(self, version: dict, buckets: list[int] | None = None) -> DataFrame:
        """The feature rows of some buckets, or of all."""
        schema = T.StructType.fromJson(json.loads(version["schema"]))
        held = version["features"].items()
        return self._read(schema, [f"features/{part}/{BUCKET}={b}" for b, part in held if buckets is None or int(b) in buckets])

    # state -----------------------------------------------------------------
    def _state(self, kind: str, parts: list[dict], buckets: list[int] | None = None) -> DataFrame:
        """The rows of some parts of the state, in some buckets or in all."""
        folders = [
            f"state/{kind}/{part['name']}/{BUCKET}={b}"
            for part in parts for b in part["buckets"] if buckets is None or b in buckets
        ]
        return self._read(_STATE[kind][1], folders)

    def _add_state(self, kind: str, rows: DataFrame, version: dict, name: str, size: int = 0) -> dict:
        """Write a part of the state."""
        buckets = self._write(rows, _STATE[kind][0], f"state/{kind}/{name}", version["n_buckets"])
        return {"name": name, "size": size, "buckets": buckets}

    def _add_batch(self, version: dict, number: int, bureau: DataFrame | None, balance: DataFrame | None) -> dict[str, list[dict]]:
        """Write the state of a batch; returns its new parts by kind."""
        added = {kind: [] for kind in _STATE}
        if bureau is not None:
            added["owners"] = [self._add_state("owners", bureau.select(APPLICANT, CREDIT), version, str(number))]
            added["credits"] = [self._add_state("credits", self._state("owners", added["owners"]), version, str(number))]
        if balance is not None:
            added["months"] = [self._add_state("months", balance_groups(balance), version, str(number))]
        return added

    def _merged(self, kind: str, version: dict, number: int) -> list[dict]:
        """The parts of the state, the smallest size of which there are enough merged into one."""
        parts = version["state"][kind]
        for size in sorted({part["size"] for part in parts}):
            alike = [part for part in parts if part["size"] == size]
            if len(alike) >= MERGED_PARTS:
                rows = self._state(kind, alike)
                rows = _added_up(rows) if kind == "months" else rows
                merged = self._add_state(kind, rows, version, f"{number}-merged", size + 1)
                return [part for part in parts if part not in alike] + [merged]
        return parts

    # operations --------------------------------------------------------------
    def table(self) -> DataFrame:
        """The current feature table."""
        current = self._current()
        if current is None:
            raise ValueError(f"no feature table at {self.root}")
        return self._stored(current)

    def initialize(self, spine: DataFrame, bureau: DataFrame | None = None) -> None:
        """Create the table: one row per distinct spine applicant, features from ``bureau`` alone.

        ``bureau`` (optional) is stored as credit state, e.g. when only monthly rows
        will arrive later.  Does nothing if there is a table.
        """
        if self._current() is not None:
            return
        version = {"n_buckets": self.buckets}
        version["state"] = self._add_batch(version, 0, bureau, None)
        features = self.builder(self._state("credits", version["state"]["credits"]), self._state("months", []))
        rows = spine.select(APPLICANT).distinct().join(features, APPLICANT, "left").select(*features.columns)
        version["schema"] = rows.schema.json()
        version["features"] = {str(b): 0 for b in self._write(rows, APPLICANT, "features/0", self.buckets)}
        self._publish(0, version, AppliedBatches({}, {}))

    def apply(
        self, batch_id: int, bureau: DataFrame | None = None, balance: DataFrame | None = None, source: str = "batches"
    ) -> bool:
        """Merge one batch of a source; returns False if it was already applied."""
        current = self._current()
        if current is None:
            raise ValueError("initialize the table before applying batches")
        applied = AppliedBatches(current["below"], current["others"])
        if (source, batch_id) in applied:
            return False
        number = current["number"] + 1
        added = self._add_batch(current, number, bureau, balance)
        state = {kind: self._merged(kind, current, number) + added[kind] for kind in _STATE}
        version = {key: current[key] for key in ("n_buckets", "schema", "features")} | {"state": state}
        version["features"] = current["features"] | self._refreshed(version, number, added)
        self._publish(number, version, applied.plus(source, batch_id))
        return True

    def _refreshed(self, version: dict, number: int, added: dict[str, list[dict]]) -> dict[str, int]:
        """Recompute the applicants whose credits were added to, and write their buckets anew."""
        state, n_buckets = version["state"], version["n_buckets"]
        changed = [(kind, added[kind]) for kind in ("owners", "months")]
        credits = self._state(*changed[0]).select(CREDIT).unionByName(self._state(*changed[1]).select(CREDIT)).distinct()
        owners = self._state("owners", state["owners"], [b for _, parts in changed for part in parts for b in part["buckets"]])
        applicants = owners.join(credits, CREDIT, "left_semi").select(APPLICANT).distinct()
        folder = f"touched/{number}"
        buckets = self._write(applicants, APPLICANT, f"{folder}/applicants", n_buckets)
        if not buckets:
            return {}
        applicants = self._read(f"{APPLICANT} bigint", [f"{folder}/applicants/{BUCKET}={b}" for b in buckets])

        held = self._state("credits", state["credits"], buckets).join(applicants, APPLICANT, "left_semi")
        credit_buckets = self._write(held, CREDIT, f"{folder}/credits", n_buckets)
        held = self._read(_STATE["credits"][1], [f"{folder}/credits/{BUCKET}={b}" for b in credit_buckets])
        months = self._state("months", state["months"], credit_buckets).join(held, CREDIT, "left_semi")
        recomputed = self.builder(held, _added_up(months))

        stored = self._stored(version, buckets)
        kept = stored.join(applicants, APPLICANT, "left_anti")
        updated = stored.select(APPLICANT).join(applicants, APPLICANT, "left_semi").join(recomputed, APPLICANT, "left")
        rows = kept.unionByName(updated.select(*stored.columns))
        return {str(b): number for b in self._write(rows, APPLICANT, f"features/{number}", n_buckets)}


def _added_up(months: DataFrame) -> DataFrame:
    # Few groups repeat between parts; dealt by credit, they are also in place for what follows.
    return dealt(months, CREDIT).groupBy(CREDIT, MONTH, LEVEL).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_unknown").alias("n_unknown"))
