"""URL allow and block rules, stored as sorted arrays of 64-bit digests that executors memory-map.

Even a hundred million rules need no task heap and no shuffle, because all tasks on a machine share the mapped
pages. Each batch of keys is looked up with one vectorised binary search, and every hit is verified against the
stored key, so a digest collision cannot change a verdict.

The index has a key for each rule (host plus path) and for each host. A host's entry lists the path lengths of its
rules, so only URL path prefixes of those lengths are looked up.
"""

import json
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    substring_index,
    translate,
    xxhash64,
)

from servicebay.llm.arrow_files import create_file, new_file_name, open_file
from servicebay.llm.tasks import (
    Columns,
    map_groups,
    ship_library,
    store,
    sanitize_text,
    unique_column_name,
)
from servicebay.sources import filesystem

ALLOW, BLOCK = "allow", "block"

_MANIFEST = "index.json"

# Must match the seed of Spark's xxhash64, which is used to hash the rules.
_SEED = 42


@dataclass(frozen=True)
class UrlIndex:
    """A sharded index of URL rules. A key is in shard ``digest % len(files)``; an empty shard's file name is None."""

    folder: str
    files: tuple[str | None, ...]
    digest_bits: int
    longest_host: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "UrlIndex":
        """Load an index written by ``build_url_index``."""
        manifest = json.loads(
            filesystem.read_text(spark, filesystem.join(folder, _MANIFEST))
        )
        return cls(
            filesystem.qualify_path(spark, folder),
            tuple(manifest.pop("files")),
            **manifest,
        )

    def find(self, keys: Sequence[str]) -> dict[str, dict]:
        """Return the index entry for each key, omitting keys that are not found."""
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys),
            np.uint64,
            len(keys),
        )
        digests = hashes.view(np.int64) >> (64 - self.digest_bits)
        query_keys = pa.array(keys, pa.string())
        matches = {}
        for shard, entries in _open_index_files(self).items():
            shard_digests = entries["digest"].to_numpy(zero_copy_only=True)
            pending = np.flatnonzero(digests % len(self.files) == shard)
            pos = np.searchsorted(shard_digests, digests[pending])
            while len(pending):
                same_digest = (pos < len(shard_digests)) & (
                    shard_digests.take(pos, mode="clip") == digests[pending]
                )
                pending, pos = pending[same_digest], pos[same_digest]
                same_key = pc.equal(
                    entries["key"].take(pos), query_keys.take(pending)
                ).to_numpy(zero_copy_only=False)
                matches.update(
                    (entry["key"], entry)
                    for entry in entries.take(pos[same_key]).to_pylist()
                )
                pending, pos = pending[~same_key], pos[~same_key] + 1
        return matches


def build_url_index(
    rules: DataFrame, folder: str, keys_per_file: int = 2**20, digest_bits: int = 64
) -> UrlIndex:
    """Write rules (``host``, ``path``, ``verdict``) to a new index folder shared by all executors.

    A null path is treated as empty. When rules conflict, the block rule takes precedence. Rules that have no host or
    cannot match any URL are ignored; an unknown verdict is an error. Lowering ``digest_bits`` only adds collisions.
    """
    spark = rules.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, filesystem.join(folder, _MANIFEST)):
        raise FileExistsError(f"{folder} already holds an index")
    if not rules.filter(
        ~coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))
    ).isEmpty():
        raise ValueError(f"every verdict must be {ALLOW} or {BLOCK}")

    host = _lower_ascii(sanitize_text("host"))
    path = sanitize_text("path")
    valid_rules = rules.filter(
        host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/[^?#]*)?\z")
    )
    rule_entries = valid_rules.select(concat(host, path).alias("key"), "verdict")
    host_entries = valid_rules.select(
        host.alias("key"), F.length(path).alias("path_length")
    )
    by_key = rule_entries.unionByName(host_entries, allowMissingColumns=True).groupBy(
        "key"
    )
    entries = store(
        by_key.agg(
            F.max("verdict").alias("verdict"),
            collect_set("path_length").alias("path_lengths"),
        )
    )

    num_keys, longest_host = entries.agg(
        count("*"), F.max(F.length(substring_index("key", "/", 1)))
    ).first()
    num_shards = num_keys // keys_per_file + 1
    hashed = entries.withColumn("digest", shiftright(xxhash64("key"), 64 - digest_bits))
    sharded = hashed.withColumn("shard", pmod("digest", lit(num_shards)))
    file_names = dict(
        map_groups(
            sharded, ["shard"], partial(_write_file, folder), "shard long, name string"
        ).collect()
    )
    files = [file_names.get(shard) for shard in range(num_shards)]
    manifest = {
        "files": files,
        "digest_bits": digest_bits,
        "longest_host": longest_host or 0,
    }
    filesystem.create_text(
        spark, filesystem.join(folder, _MANIFEST), json.dumps(manifest)
    )
    return UrlIndex.load(spark, folder)


def with_url_verdicts(
    pages: DataFrame, index: UrlIndex, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule`` (null if none matches) and ``verdict`` columns.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    runs from there to ``?`` or ``#``. A rule matches its host and all subdomains if its path is a prefix of the URL's
    path. The longest matching rule applies, with ties broken by the longer host. A null URL, or one without ``://``,
    has an empty host and path and gets ``default``. Rows are evaluated independently, so duplicates are preserved.
    """
    ship_library(pages.sparkSession)

    @arrow_udf("rule string, verdict string")
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        decisions = _match_rules(index, hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            decisions, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host, path = (
        regexp_extract(sanitize_text(url_column), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    decision_column = unique_column_name(pages, "decision")
    rule = col(decision_column)["rule"]
    verdict = coalesce(col(decision_column)["verdict"], lit(default))
    return (
        pages.withColumns({"host": _lower_ascii(host), "path": path})
        .withColumn(decision_column, match_urls("host", "path"))
        .withColumns({"rule": rule, "verdict": verdict})
        .drop(decision_column)
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _write_file(folder: str, entries: pa.Table) -> Columns:
    name = new_file_name(entries["shard"][0].as_py())
    sorted_entries = entries.drop_columns("shard").sort_by("digest").combine_chunks()
    with create_file(filesystem.join(folder, name), sorted_entries.schema) as writer:
        writer.write_table(sorted_entries)
    return entries["shard"][:1], [name]


@lru_cache(maxsize=2)
def _open_index_files(index: UrlIndex) -> dict[int, pa.RecordBatch]:
    paths = {
        shard: filesystem.join(index.folder, name)
        for shard, name in enumerate(index.files)
        if name
    }
    return {shard: open_file(path).get_batch(0) for shard, path in paths.items()}


def _domain_suffixes(host: str, max_length: int) -> Iterator[str]:
    """Yield the host and its parent domains, skipping any longer than ``max_length``."""
    suffix = f".{host}"[-max_length - 1 :]
    return (
        suffix[pos + 1 :] for pos, character in enumerate(suffix) if character == "."
    )


def _match_rules(
    index: UrlIndex, hosts: list[str], paths: list[str]
) -> list[tuple[str | None, str | None]]:
    domains = {
        host: list(_domain_suffixes(host, index.longest_host)) for host in set(hosts)
    }
    host_entries = index.find(
        list({domain for suffixes in domains.values() for domain in suffixes})
    )
    candidates = [
        [
            domain + path[:length]
            for domain in domains[host]
            if domain in host_entries
            for length in host_entries[domain]["path_lengths"]
            if length <= len(path)
        ]
        for host, path in zip(hosts, paths, strict=True)
    ]
    entries = index.find(list({key for keys in candidates for key in keys}))
    verdicts = {
        key: entry["verdict"] for key, entry in entries.items() if entry["verdict"]
    }
    rules = (
        max(filter(verdicts.__contains__, keys), key=len, default=None)
        for keys in candidates
    )
    return [(rule, verdicts.get(rule)) for rule in rules]
