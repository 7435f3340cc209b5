"""Allow and block URLs by wildcard rules, using a bit-parallel automaton.

Each character of each rule is one bit of a state vector, stored in as many 64-bit words as needed.
Each input byte shifts the state by one bit and masks it (Shift-And); a ``*`` adds a self-loop to
the preceding bit. All rules are therefore matched in a single pass, without backtracking.

Large rule sets are hash-partitioned by domain across multiple automata. A URL is then matched only
against the automata in its domain's bucket and those for rules without a literal domain.
"""

import math
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline.llm.buffers import get_text_buffers


class Rule(NamedTuple):
    """An allow or block verdict for a host and its subdomains, under the path prefix ``path``.

    In both ``host`` and ``path``, ``*`` matches any sequence of characters and ``?`` matches one.
    """

    verdict: str
    host: str
    path: str = ""


PAGE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Delimits host and path in a canonical URL; it cannot occur in either part.
SEPARATOR = "#"

# Tasks build automata on demand (about 60 kB each) and keep them in an LRU cache.
RULES_PER_AUTOMATON = 128
MAX_CACHED_AUTOMATA = 4096

# URLs are matched in chunks whose state vectors total at most this many words.
MAX_BATCH_WORDS = 1 << 16

NO_RULE = np.iinfo(np.int32).max

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ANY_BYTE = np.arange(256) != ord(SEPARATOR)
_CONTINUATION_BYTE = np.arange(256) >> 6 == 0b10


class _Automaton:
    """Shift-And matcher for indexed rules. Earlier rules use lower bits and take precedence."""

    def __init__(self, rules: Sequence[tuple[int, Rule]]):
        globs = [
            (
                rule_id,
                f"{prefix}{rule.host.translate(_LOWER_CASE)}{SEPARATOR}{rule.path}*".encode(),
            )
            for rule_id, rule in rules
            for prefix in ("", "*.")
        ]
        num_states = sum(1 + len(glob) - glob.count(b"*") for _, glob in globs)
        num_words = num_states // 64 + 1
        self.enters, self.stays = np.zeros((2, 256, num_words), np.uint64)
        self.initial, self.accepting = np.zeros((2, num_words), np.uint64)
        self.rule_of_state = np.zeros(64 * num_words, np.int32)

        # A glob's first state has no incoming transition, so no bits leak from the previous glob.
        state = -1
        for rule_id, glob in globs:
            state += 1
            word = state // 64
            bit = np.uint64(1 << state % 64)
            self.initial[word] |= bit
            for byte in glob:
                if byte == ord("*"):
                    self.stays[_ANY_BYTE, word] |= bit
                    continue
                state += 1
                word = state // 64
                bit = np.uint64(1 << state % 64)
                if byte == ord("?"):
                    self.enters[_ANY_BYTE & ~_CONTINUATION_BYTE, word] |= bit
                    self.stays[_CONTINUATION_BYTE, word] |= bit
                else:
                    self.enters[byte, word] |= bit
            self.accepting[word] |= bit
            self.rule_of_state[state] = rule_id

        # Deduplicate the masks: most bytes appear in no rule, so their masks are identical.
        masks = [mask.tobytes() for mask in np.hstack([self.enters, self.stays])]
        unique, self.kind_of_byte = np.unique(
            list(map(masks.index, masks)), return_inverse=True
        )
        self.enters, self.stays = self.enters[unique], self.stays[unique]

    def first_match(self, urls: pa.Array) -> np.ndarray:
        """Return the index of the first matching rule for each URL, or ``NO_RULE``."""
        data, offsets = get_text_buffers(urls)
        data = self.kind_of_byte[data]
        # Sort by descending length so the URLs still being scanned are always the leading rows.
        order = np.argsort(-np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        states = np.tile(self.initial, (len(urls), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            byte = data[starts[:num_active] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            states[:num_active] = (shifted & self.enters[byte]) | (
                state & self.stays[byte]
            )

        matches = states[np.argsort(order)] & self.accepting
        word = (matches != 0).argmax(axis=1)
        bits = matches[np.arange(len(urls)), word]
        lowest_bit = np.frexp((bits & -bits).astype(np.float64))[1] - 1
        return np.where(bits == 0, NO_RULE, self.rule_of_state[64 * word + lowest_bit])


def _domain(host: str) -> str:
    return ".".join(host.split(".")[-2:])


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return a ``rule``, ``verdict`` struct for the longest match; both are null without one."""
    rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    names = pa.array([rule.host + rule.path for rule in rules], pa.string())
    verdicts = pa.array([rule.verdict for rule in rules], pa.string())
    num_buckets = math.ceil(len(rules) / RULES_PER_AUTOMATON)
    buckets = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        domain = _domain(rule.host.translate(_LOWER_CASE))
        is_bucketed = num_buckets > 1 and "." in domain and not {"*", "?"} & set(domain)
        buckets[
            zlib.crc32(domain.encode()) % num_buckets if is_bucketed else None
        ].append((rule_id, rule))

    @F.arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        @lru_cache(MAX_CACHED_AUTOMATA)
        def get_automaton(bucket: int | None, offset: int) -> _Automaton:
            return _Automaton(buckets[bucket][offset : offset + RULES_PER_AUTOMATON])

        for urls, url_buckets in batches:
            matches = np.full(len(urls), NO_RULE)
            order = np.argsort(url_buckets.to_numpy())
            bucket_ids, starts = np.unique(
                url_buckets.to_numpy()[order], return_index=True
            )
            for bucket, rows in [
                (None, order),
                *zip(bucket_ids.tolist(), np.split(order, starts[1:])),
            ]:
                for offset in range(
                    0, len(buckets.get(bucket, ())), RULES_PER_AUTOMATON
                ):
                    automaton = get_automaton(bucket, offset)
                    chunk_size = max(1, MAX_BATCH_WORDS // len(automaton.initial))
                    for chunk in np.split(
                        rows, range(chunk_size, len(rows), chunk_size)
                    ):
                        matches[chunk] = np.minimum(
                            matches[chunk], automaton.first_match(urls.take(chunk))
                        )
            matches = pa.array(matches, mask=matches == NO_RULE)
            fields = [names.take(matches), verdicts.take(matches)]
            yield pa.StructArray.from_arrays(fields, ["rule", "verdict"])

    bucket = F.crc32(F.substring_index(host, ".", -2).cast("binary")) % max(
        num_buckets, 1
    )
    return match_rules(F.concat_ws(SEPARATOR, host, path), bucket)


def canonicalise_url(host: Column, path: Column) -> tuple[Column, Column]:
    """Strip user info, port and trailing dots from a host, and empty or ``.`` segments from a path.

    Each part is percent-decoded unless it contains a malformed escape.
    """

    def percent_decode(part: Column) -> Column:
        decoded = F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))
        return F.replace(F.coalesce(decoded, part), F.lit(SEPARATOR), F.lit("%23"))

    host = F.regexp_replace(F.substring_index(host, "@", -1), r":\d*\z", "")
    path = F.regexp_replace(
        F.concat(F.lit("/"), percent_decode(path)), r"/\.?(?=/)", ""
    )
    return F.rtrim(F.lower(percent_decode(host)), F.lit(".")), path


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the longest matching ``rule``, and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lower-cased;
    the path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null, empty or
    has no ``://``. URLs are never truncated. Ties between rules of equal length go to ``block``,
    then to the rule listed first. There is no limit on the number of rules.

    If no rule matches, ``rule`` is null and matching falls back to the canonical URL (see
    ``canonicalise_url``), so a port or percent-encoding cannot bypass the rules. ``canonical_rule``
    holds the rule matched by this fallback. If nothing matches there either, the verdict is
    ``default``.

    Rows are evaluated independently and duplicates are kept; empty input gives empty output. Other
    columns are preserved, except that those named like an added column are overwritten.
    """
    url, pattern = F.coalesce(F.col(url_column), F.lit("")), "://([^/?#]*)([^?#]*)"
    host = F.translate(
        F.regexp_extract(url, pattern, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    raw_parts = F.col("host"), F.col("path")
    return (
        pages.withColumns({"host": host, "path": F.regexp_extract(url, pattern, 2)})
        .withColumn("rule", _longest_matching_rule(rules, *raw_parts))
        .withColumn(
            "verdict", _longest_matching_rule(rules, *canonicalise_url(*raw_parts))
        )
        .withColumns(
            {
                "rule": F.col("rule.rule"),
                "verdict": F.coalesce(
                    "rule.verdict", "verdict.verdict", F.lit(default)
                ),
                "canonical_rule": F.when(F.isnull("rule.rule"), F.col("verdict.rule")),
            }
        )
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page under ``PAGE_RULES``."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return apply_url_rules(pages, PAGE_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


PAGE_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), decoded AS (
    SELECT *, regexp_replace(string_split(host, '@')[-1], ':[0-9]*$', '') AS bare_host,
           rtrim(lower(coalesce(try(url_decode(bare_host)), bare_host)), '.') AS plain_host,
           regexp_replace('/' || coalesce(try(url_decode(path)), path), '(/[.]?)*/', '/', 'g')
               AS plain_path
    FROM urls
), forms AS (
    SELECT page_id, true AS as_written, host, path FROM decoded
    UNION ALL SELECT page_id, false, plain_host, plain_path FROM decoded
), fits AS (
    SELECT page_id, as_written, r.host || r.path AS name, verdict
    FROM forms u JOIN rules r
      ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY as_written DESC, length(name) DESC) = 1
)
SELECT page_id, host, path, CASE WHEN as_written THEN name END AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN fits USING (page_id)
"""
