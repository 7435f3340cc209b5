"""Detect and redact PII and secrets with regex candidates and a gradient-boosted classifier.

Strict and loose patterns generate candidate spans, which may overlap. Gradient-boosted trees score
each span from its format and surrounding words. The scores are calibrated on held-out examples, and
each PII type gets the threshold that meets a target precision on that set. Well-formed matches of
the strict patterns are kept regardless of their score.

Text is processed row by row using only Spark built-in functions, without a shuffle. The trees are
trained on a bounded feature table and evaluated as array lookups.
"""

import json
import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STRICT_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (*STRICT_PII_TYPES, "ssn", "secret")


class SpanRecogniser(NamedTuple):
    """A regex for one PII type, with a cheaper ``hint`` prefilter that every match satisfies."""

    kind: str
    is_strict: bool
    hint: str
    pattern: str


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long runs.
_AT = r"(?: ?[\[(](?i:at)[\])] ?| (?:at|AT) )"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| (?:dot|DOT) )"
_OBFUSCATED_EMAIL_PATTERN = r" (?:at|AT) [A-Za-z0-9-]++(?:\.[A-Za-z0-9-]| (?:dot|DOT) )"
RECOGNISERS = (
    SpanRecogniser(
        "email",
        True,
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanRecogniser(
        "ip", True, r"[0-9]\.", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
    ),
    SpanRecogniser("card", True, "[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    SpanRecogniser("phone", True, r"\+", r"\+[0-9][ ().0-9-]+[0-9]"),
    SpanRecogniser(
        "email",
        False,
        rf"[\[(](?i:at|dot)|{_OBFUSCATED_EMAIL_PATTERN}",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)++",
    ),
    SpanRecogniser(
        "ip", False, ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    SpanRecogniser(
        "card",
        False,
        "[0-9]{4}",
        r"(?<![0-9])[0-9]{4}([ ./-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    ),
    SpanRecogniser(
        "phone",
        False,
        "[0-9]",
        r"(?<![0-9])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+",
    ),
    SpanRecogniser(
        "ssn",
        False,
        "[0-9]{4}",
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
    ),
    SpanRecogniser(
        "secret",
        False,
        "[0-9]",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{10,}+={0,2}",
    ),
)
PREFILTER_PATTERN = rf"[0-9@:\[(]|{_OBFUSCATED_EMAIL_PATTERN}"

# Context features: preceding keywords that indicate a PII type or non-PII, and trailing units.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "address", "login from"),
    "card": ("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "tax id", "taxpayer"),
    "secret": (
        "token",
        "secret",
        "password",
        "passwd",
        "key",
        "apikey",
        "bearer",
        "credentials",
    ),
}
NON_PII_KEYWORDS = (
    *("order", "invoice", "isbn", "version", "build", "serial", "total", "sku", "ref"),
    *("commit", "checksum"),
)
UNITS = ("eur", "usd", "km", "kg", "bytes", "units", "people", "views")
CONTEXT_CHARACTERS = 24

# Words and suffixes that precede "at" in ordinary prose rather than in an obfuscated email address.
PROSE_WORDS = (
    "is",
    "are",
    "it",
    "us",
    "me",
    "look",
    "here",
    "more",
    "online",
    "found",
    "docs",
)
PROSE_SUFFIXES = ("ed", "ing", "able")

# Templates for synthetic training examples: # is a digit, % a digit from 1 to 9, ~ a hex digit,
# * a lowercase letter, & a letter of either case or a digit, and ! a Luhn check digit. Ambiguous
# formats are labelled as PII only after a context keyword for their type.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "*****.***@****.example",
        "******@***.*****.example",
        "******[at]*****[dot]example",
        "****.***** (at) *****.example",
        "******* at ****** dot example",
        "***** at ******.***",
        "******** at *****.example",
    ),
    "ip": (
        "%#.%#.%#.%#",
        "%#.1##.%#.1##",
        "1##.%.#.%#",
        "1##.1##.1##.1##",
        "2001:db8:~~~~::~~~",
        "2001:db8:~~~~:~~:~~~~:~:~~~:~~~~",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "4###.####.####.###!",
    ),
    "phone": (
        "+1 (%##) 555-####",
        "+%# %## #######",
        "+%#%#########",
        "(%##) 555-####",
        "%##-555-####",
        "%##.555.####",
        "0% ## ## ## ##",
        "0%#/#######",
    ),
    "ssn": ("%##-%#-%###",),
    "secret": ("**_#" + "&" * 30, "***-#" + "&" * 38),
}
AMBIGUOUS_FORMATS = {
    "phone": ("%#########", "0%#########", "555-####", "%## ### ###", "0%## ######"),
    "ssn": ("%##%#%###", "%## %# %###"),
    "secret": ("~" * 32, "~" * 40, "~" * 64, "*#" + "&" * 10, "*#" + "&" * 20 + "=="),
}
NON_PII_FORMATS = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/1#/20##",
    "19##-20##",
    "1#:3#:4#",
    "20##-0%-2# 1#:2#:3#",
    "% ### ###",
    "%.###.###",
    "%#.######",
    "%######",
    "%############",
    "%###############",
    "%# %# %# %# %#",
    "978-%-###-#####-#",
    "%.%#.%###.%##",
    "**%#########",
    "~~~*%########*~~~~",
    "**********_20##",
    "*****/*******/*****-%#",
    "****%#-*****-*******",
    *(f"{word} at ******.***" for word in PROSE_WORDS[::4]),
    *(f"****{suffix} at *****.example" for suffix in PROSE_SUFFIXES),
)
FILLERS = (
    "",
    "and",
    "see",
    "it was",
    "und dann",
    "voir",
    "de la",
    "(",
    "the next is",
    "at",
    "or",
)

# MARK delimits matches. No pattern matches it, so existing occurrences can safely become STAND_IN.
MARK, STAND_IN = "\x01", "\x02"

# Offsets are summed in blocks of this many segments, which keeps texts with many spans fast.
SUM_BLOCK_SIZE = 256


@dataclass(frozen=True)
class SpanModel:
    """An ensemble of complete binary trees in heap order, whose leaves sum to calibrated log-odds.

    Node n routes a span to node 2n + 1 if its feature exceeds the split threshold, otherwise to 2n.
    ``values`` holds the split thresholds followed by the leaf values; node 0 is unused.
    """

    depth: int
    features: list[list[int]]
    values: list[list[float]]
    bias: float
    thresholds: list[float]


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would recompute each use in a lambda."""
    return F.transform(F.array(value), func)[0]


def _passes_luhn(digits: Column) -> Column:
    doubled = F.translate(digits, "0123456789", "0246813579")

    def add_digit(acc: Column, position: Column) -> Column:
        source = F.when(position % 2 == 0, doubled).otherwise(digits)
        return acc + F.ascii(F.substring(source, -position, 1)) - ord("0")

    checksum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)
    return F.length(digits).between(13, 19) & (checksum % 10 == 0)


def _entropy(match: Column) -> Column:
    """Return the Shannon entropy of a string's character frequencies, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - F.length(F.replace(match, character)) / F.length(match)
        return acc - frequency * F.log2(frequency)

    return F.aggregate(
        F.array_distinct(F.split(match, "")), F.lit(0.0), add_entropy_term
    )


def _extract_match_features(
    recogniser: Column, match: Column, before: Column, after: Column
) -> Column:
    """Build a match's feature array. The first feature is whether it is well-formed for its type."""
    kind = recogniser["kind"]
    digits = F.regexp_replace(match, "[^0-9]+", "")
    octet = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    is_well_formed = (
        F.when(
            kind == "ip", match.rlike(rf"^({octet}\.){{3}}{octet}$|::|^(\w++:){{7}}")
        )
        .when(kind == "card", _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "ssn", digits.rlike("^(?!000|666)...(?!00)..(?!0000)"))
        .otherwise(True)
    )
    count_patterns = (
        "[A-Za-z]",
        "[0-9]+",
        r"\.",
        "-",
        " ",
        "/",
        ":",
        r"[(\[]",
        r"^\+",
        "^0",
        "(?i)dot",
    )
    date_pattern = (
        r"^(19|20)\d\d[-./]\d\d?([-./]\d\d?\b|\d\d$)|^\d\d?[-./]\d\d?[-./](19|20)\d\d\b"
    )
    features = [
        is_well_formed,
        recogniser["number"],
        F.length(match),
        F.length(digits),
        F.length(F.regexp_extract(match, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(match), "[0-9]+", 0)),
        match.rlike(date_pattern),
        F.rlike(before, recogniser["cue"]),
        before.rlike(_keyword_pattern(NON_PII_KEYWORDS)),
        after.rlike(rf"(?i)^ ?({'|'.join(UNITS)})\b"),
        before.rlike(r"\w\z") | after.rlike(r"^\w"),
        match.rlike(
            rf"(?i)^({'|'.join(PROSE_WORDS)}|[a-z]{{3,}}({'|'.join(PROSE_SUFFIXES)})) at "
        ),
        F.when(kind == "secret", 8 * _entropy(match)).otherwise(0),
    ]
    counts = [F.regexp_count(match, F.lit(pattern)) for pattern in count_patterns]
    return F.array(*(feature.cast("int") for feature in features), *counts)


def _keyword_pattern(keywords: tuple[str, ...]) -> str:
    """Build a regex that matches any keyword, including within identifiers such as ``api_key``."""
    return rf"(?iu)(?<!\p{{L}})({'|'.join(keywords)})(?!\p{{L}})"


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans with ``start``, ``end``, ``kind``, ``is_strict`` and ``features``.

    Offsets are zero-based code point positions, and the end is exclusive.
    """
    metadata = [
        {
            "number": i,
            "kind": r.kind,
            "is_strict": r.is_strict,
            "cue": _keyword_pattern(CONTEXT_KEYWORDS[r.kind]),
        }
        for i, r in enumerate(RECOGNISERS)
    ]
    recognisers = F.from_json(
        F.lit(json.dumps(metadata)),
        "array<struct<number: int, kind: string, is_strict: boolean, cue: string>>",
    )

    def split_on_matches(sanitised: Column) -> Column:
        """Split the text into alternating unmatched and matched segments for each recogniser."""
        delimited = (
            F.when(
                sanitised.rlike(r.hint),
                F.regexp_replace(sanitised, r.pattern, f"{MARK}$0{MARK}"),
            )
            for r in RECOGNISERS
        )
        return F.transform(
            F.array(*delimited), lambda x: F.split(F.coalesce(x, F.lit("")), MARK)
        )

    def extract_spans(recogniser: Column, segments: Column) -> Column:
        def sum_range(values: Column, first: Column, last: Column) -> Column:
            indices = F.sequence(first, F.least(last, F.size(values) - 1))
            return F.aggregate(indices, F.lit(0), lambda acc, i: acc + F.get(values, i))

        def build_spans(lengths: Column) -> Column:
            block_sums = F.transform(
                F.sequence(F.lit(0), F.size(segments) - 1, F.lit(SUM_BLOCK_SIZE)),
                lambda first: sum_range(lengths, first, first + (SUM_BLOCK_SIZE - 1)),
            )
            match_indices = F.sequence(F.lit(1), F.size(segments) - 2, F.lit(2))
            return _bind_once(
                F.array_prepend(block_sums, 0),
                lambda sums: F.transform(
                    match_indices, lambda i: build_span(i, lengths, sums)
                ),
            )

        def build_span(index: Column, lengths: Column, sums: Column) -> Column:
            block = (index / SUM_BLOCK_SIZE).cast("int")
            end = sum_range(sums, F.lit(0), block) + sum_range(
                lengths, block * SUM_BLOCK_SIZE, index
            )
            before = F.right(F.get(segments, index - 1), F.lit(CONTEXT_CHARACTERS))
            after = F.left(F.get(segments, index + 1), F.lit(CONTEXT_CHARACTERS))
            return F.struct(
                (end - F.get(lengths, index)).alias("start"),
                end.alias("end"),
                recogniser["kind"].alias("kind"),
                recogniser["is_strict"].alias("is_strict"),
                _extract_match_features(
                    recogniser, F.get(segments, index), before, after
                ).alias("features"),
            )

        lengths = F.transform(segments, lambda segment: F.length(segment))
        return F.when(F.size(segments) > 1, _bind_once(lengths, build_spans))

    sanitised = F.when(
        text.rlike(PREFILTER_PATTERN), F.replace(text, F.lit(MARK), F.lit(STAND_IN))
    )
    return F.flatten(
        F.array_compact(
            F.zip_with(
                recognisers, _bind_once(sanitised, split_on_matches), extract_spans
            )
        )
    )


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 6000, seed: int = 42
) -> DataFrame:
    """Generate ``text`` snippets containing one synthetic value each, with ground-truth ``spans``.

    Use these as training data when no annotated documents are available.
    """
    formats = [
        {
            "kind": kind,
            "is_telling": group is UNAMBIGUOUS_FORMATS,
            "shape": template,
            "cues": CONTEXT_KEYWORDS[kind],
        }
        for group in (UNAMBIGUOUS_FORMATS, AMBIGUOUS_FORMATS)
        for kind, templates in group.items()
        for template in templates
    ] + [{"shape": template, "cues": FILLERS} for template in NON_PII_FORMATS]
    schema = "array<struct<kind: string, is_telling: boolean, shape: string, cues: array<string>>>"
    alphabets = {
        "#": string.digits,
        "%": string.digits[1:],
        "~": string.hexdigits[:16],
        "*": string.ascii_lowercase,
        "&": string.ascii_letters + string.digits,
    }
    alphabets = F.from_json(F.lit(json.dumps(alphabets)), "map<string, string>")

    def choose(options: Column | tuple[str, ...], salt: Column | str) -> Column:
        if isinstance(options, tuple):
            options = F.split(F.lit("\n".join(options)), "\n")
        return F.get(
            options, F.pmod(F.hash("id", F.lit(seed), F.lit(salt)), F.size(options))
        )

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        return F.coalesce(
            choose(F.split(F.try_element_at(alphabets, symbol), ""), position), symbol
        )

    luhn_valid_values = F.filter(
        F.transform(
            F.split(F.lit(string.digits), ""),
            lambda digit: F.replace("value", F.lit("!"), digit),
        ),
        lambda value: _passes_luhn(F.regexp_replace(value, "[^0-9]", "")),
    )
    context_type = F.col("setting")
    is_email = F.col("format.kind") == "email"
    keyword = (
        F.when(context_type == "personal", choose(F.col("format.cues"), "cue"))
        .when(context_type == "impersonal", choose(NON_PII_KEYWORDS, "cue"))
        .otherwise(choose(FILLERS, "cue"))
    )
    separator = choose((" ", ": ", " no. ", ' = "'), "link")
    before = F.concat(choose(FILLERS, "opening"), F.lit(" "), keyword, separator)
    # An expiry date after a card number produces a candidate that is too long to be a valid card.
    expiry = F.when(
        F.col("format.kind") == "card", choose(("", " 11 29", " 03/28"), "expiry")
    )
    after = F.when(
        context_type == "measured", F.concat(F.lit(" "), choose(UNITS, "unit"))
    ).otherwise(
        F.concat_ws(
            "", expiry, choose((" ", ". ", ", "), "stop"), choose(FILLERS, "closing")
        )
    )
    is_pii = F.col("format.kind").isNotNull() & (
        is_email
        | (context_type == "personal")
        | (F.col("format.is_telling") & (context_type == "plain"))
    )
    span = F.struct(
        F.col("format.kind").alias("kind"),
        F.length(before).alias("start"),
        (F.length(before) + F.length("value")).alias("end"),
    )
    return (
        spark.range(num_rows)
        .withColumn(
            "format", choose(F.from_json(F.lit(json.dumps(formats)), schema), "format")
        )
        .withColumn(
            "setting",
            choose(
                ("plain", "plain", "personal", "personal", "impersonal", "measured"),
                "setting",
            ),
        )
        .withColumn(
            "value",
            F.array_join(
                F.transform(F.split("format.shape", ""), fill_placeholder), ""
            ),
        )
        .withColumn("value", F.coalesce(F.get(luhn_valid_values, 0), "value"))
        .select(
            F.concat(before, "value", after).alias("text"),
            F.array_compact(F.array(F.when(is_pii, span))).alias("spans"),
        )
    )


def fit_span_model(
    examples: DataFrame,
    target_precision: float = 0.98,
    max_candidates: int = 50_000,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> SpanModel:
    """Train the trees on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_candidates`` labelled candidates are used, sampled by hash. A third of the texts
    are held out from boosting for Platt scaling and threshold selection. Thresholds are at least
    0.5. Null ``spans`` are treated as empty. If there are no candidates, the model selects nothing.
    """
    candidate = F.col("candidate")
    is_positive = F.exists(
        "spans",
        lambda span: (span["kind"] == candidate["kind"])
        & (span["start"] == candidate["start"])
        & (span["end"] == candidate["end"]),
    )
    # Unlike explode, explode_outer does not make Spark recompute the array for an inferred filter.
    sample = (
        examples.withColumn(
            "candidate", F.explode_outer(find_candidate_spans(F.col("text")))
        )
        .filter(candidate.isNotNull())
        .select(
            F.xxhash64("text", candidate).alias("draw"),
            (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("is_held_out"),
            "candidate.kind",
            "candidate.features",
            F.coalesce(is_positive, F.lit(False)).alias("label"),
        )
        .orderBy("draw", "label")
        .limit(max_candidates)
        .collect()
    )
    if not sample:
        return SpanModel(depth, [], [], 0.0, [1.0] * len(PII_TYPES))
    _, is_held_out, kinds, features, labels = map(np.array, zip(*sample))

    margins, trees = np.zeros(len(labels)), []
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-margins))
        gradients, hessians = (probs - labels, probs * (1 - probs)) * ~is_held_out[None]
        split_features, values, leaves = _grow_tree(
            features, gradients, hessians, depth
        )
        values[2**depth :] *= learning_rate
        margins += values[leaves]
        trees.append((split_features, values))
    split_features, values = map(np.array, zip(*trees))

    margins = margins[is_held_out]
    labels = labels[is_held_out]
    kinds = kinds[is_held_out]
    slope, bias = _platt_scaling(margins, labels)
    values[:, 2**depth :] *= slope
    scores = 1 / (1 + np.exp(-(slope * margins + bias)))
    thresholds = []
    for kind in PII_TYPES:
        for threshold in np.linspace(0.5, 1, 51):
            selected = labels[(kinds == kind) & (scores >= threshold)]
            if selected.sum() >= target_precision * len(selected):
                break
        thresholds.append(float(threshold))
    return SpanModel(
        depth, split_features.tolist(), values.tolist(), float(bias), thresholds
    )


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a complete tree as one Newton step. Return split features, values and each row's leaf."""
    num_bins, num_features = 64, features.shape[1]
    bin_indices = np.minimum(features, num_bins - 1) + num_bins * np.arange(
        num_features
    )
    split_features = np.zeros(2**depth, np.int64)
    values = np.zeros(2 ** (depth + 1))
    nodes = np.ones(len(features), np.int64)
    for width in 2 ** np.arange(depth):
        hist_indices = (
            (nodes - width)[:, None] * num_features * num_bins + bin_indices
        ).ravel()
        grad_sum, hess_sum = (
            np.bincount(
                hist_indices,
                np.repeat(weights, num_features),
                width * num_features * num_bins,
            )
            .reshape(width, num_features, num_bins)
            .cumsum(axis=2)
            for weights in (gradients, hessians)
        )
        gains = grad_sum**2 / (hess_sum + 1) + (
            grad_sum[..., -1:] - grad_sum
        ) ** 2 / (hess_sum[..., -1:] - hess_sum + 1)
        best_splits = gains.reshape(width, -1).argmax(axis=1)
        split_features[width : 2 * width], values[width : 2 * width] = np.divmod(
            best_splits, num_bins
        )
        nodes = 2 * nodes + (
            features[np.arange(len(features)), split_features[nodes]] > values[nodes]
        )
    grad_sum, hess_sum = (
        np.bincount(nodes, weights, len(values)) for weights in (gradients, hessians)
    )
    values[2**depth :] = -(grad_sum / (hess_sum + 1))[2**depth :]
    return split_features, values, nodes


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the slope and bias mapping margins to log-odds, by regularised cross-entropy."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))

    def loss(params: tuple[float, float]) -> float:
        logits = params[0] * margins + params[1]
        return (
            (np.logaddexp(0, logits) - targets * logits).sum()
            + (params[0] - 1) ** 2
            + params[1] ** 2
        )

    slopes = np.geomspace(0.25, 4, 33)
    biases = np.linspace(-2, 2, 21)
    return min(((slope, bias) for slope in slopes for bias in biases), key=loss)


def detect_pii(
    documents: DataFrame,
    model: SpanModel,
    text_column: str = "text",
    keep_strict: bool = True,
) -> DataFrame:
    """Add ``spans``: the ``start``, ``end``, ``kind``, ``is_strict`` and ``score`` of detected PII.

    A candidate is selected if its score reaches the threshold for its type. With ``keep_strict``,
    every well-formed match of a strict pattern is also selected; ``is_strict`` flags these. Spans
    are sorted by position and may overlap, but are deduplicated on type, start and end.

    Null or empty text has no spans, and long text is never truncated. Rows are processed
    independently, including duplicates, and empty input gives empty output. Other columns are
    preserved; an existing ``spans`` column is replaced.
    """
    trees = [{"tests": f, "values": v} for f, v in zip(model.features, model.values)]
    trees = F.from_json(
        F.lit(json.dumps(trees)),
        "array<struct<tests: array<int>, values: array<double>>>",
    )
    thresholds = F.from_json(
        F.lit(json.dumps(dict(zip(PII_TYPES, model.thresholds)))), "map<string, double>"
    )

    def score_candidate(candidate: Column) -> Column:
        features = candidate["features"]

        def add_leaf_value(log_odds: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_above = F.get(features, F.get(tree["tests"], node)) > F.get(
                    tree["values"], node
                )
                return 2 * node + is_above.cast("int")

            leaf = F.aggregate(F.array_repeat(F.lit(0), model.depth), F.lit(1), descend)
            return log_odds + F.get(tree["values"], leaf)

        return F.struct(
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            candidate["kind"].alias("kind"),
            (candidate["is_strict"] & (features[0] == 1)).alias("is_strict"),
            (
                1 / (1 + F.exp(-F.aggregate(trees, F.lit(model.bias), add_leaf_value)))
            ).alias("score"),
        )

    def is_selected(span: Column) -> Column:
        return (span["is_strict"] & keep_strict) | (
            span["score"] >= thresholds[span["kind"]]
        )

    def deduplicate_spans(spans: Column) -> Column:
        def span_key(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.filter(
            spans, lambda span, i: span_key(span) != span_key(F.get(spans, i + 1))
        )

    selected = F.filter(
        F.transform(find_candidate_spans(F.col(text_column)), score_candidate),
        is_selected,
    )
    return documents.withColumn(
        "spans", _bind_once(F.sort_array(selected), deduplicate_spans)
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a tag such as ``[EMAIL]``. ``spans`` must be sorted.

    Overlapping spans are merged and take the tag of the first. Text without spans, including null
    text, is returned unchanged.
    """

    def redact(precomputed: Column) -> Column:
        # A fixed-width encoding allows slicing without scanning the preceding text. Each slice is
        # decoded with the previous character so that U+FEFF is never read as a byte order mark.
        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substring(
                precomputed["units"], 4 * start + 1, 4 * (end - start + 1)
            )
            return F.substr(F.decode(encoded, "UTF-32"), F.lit(2))

        # Starts and ends are sorted independently, so a gap occurs where a start follows the previous end.
        def render_gap_and_tag(span: Column, index: Column) -> Column:
            previous_end = F.get(precomputed["ends"], index)
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), tag),
            )

        trailing_text = slice_text(F.array_max(precomputed["ends"]), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_tag), ""), trailing_text
        )

    precomputed = F.struct(
        F.encode(F.concat(F.lit(" "), text), "UTF-32").alias("units"),
        F.array_prepend(F.sort_array(spans["end"]), 0).alias("ends"),
    )
    return F.when(F.size(spans) > 0, _bind_once(precomputed, redact)).otherwise(text)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's strict match counts and digest, and all spans as kind:start:end."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    detections = detect_pii(
        documents, fit_span_model(generate_synthetic_examples(spark))
    )

    def format_spans(spans: Column) -> Column:
        sortable_entries = F.transform(
            spans,
            lambda span: F.struct(
                F.array_position(F.lit(list(PII_TYPES)), span["kind"]),
                span["start"],
                span["end"],
                F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                    "entry"
                ),
            ),
        )
        return F.array_join(F.sort_array(sortable_entries)["entry"], ",")

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    strict_spans = F.filter("spans", lambda span: span["is_strict"])
    return detections.select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_PII_TYPES),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
