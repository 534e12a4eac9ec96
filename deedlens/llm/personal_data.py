"""Detect personal data (PII) using regexes and context patterns bootstrapped from the corpus.

Email addresses, IP addresses, card numbers and phone numbers in standard formats are the *seeds*.
The words around a mention form its *patterns*, such as "call me on _". Patterns and the identifiers
they occur with form a bipartite graph that is scored iteratively (following Brin, 1998, and Pantel
and Pennacchiotti, 2006): a pattern is trusted if most of its identifiers are classified as one
kind, and an identifier is accepted if it occurs in trusted patterns. Identifiers discovered in one
round can make more patterns trusted in the next.

Implemented entirely with Spark SQL expressions; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlens.functions.sql import array, with_sql_columns, over, summarize, text
from deedlens.llm.columns import sanitize_text
from deedlens.operators.joins import lookup_join
from deedlens.scratch import stage

# Regexes for the standard formats. Possessive quantifiers and lookbehinds don't change the matches,
# but keep matching linear-time and avoid stack overflows on very long runs of letters or digits.
SEED_FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Matches candidate identifiers of unknown format, 6 to 80 characters long: groups of digits, or a
# word containing a digit, an at sign or an underscore.
_CANDIDATE_FORMAT = (
    r"(?<![\p{L}\w@.+-])(?:"
    r"[+(0-9][\x20()./0-9-]{4,78}[0-9]"
    r"|(?=[\p{L}.+-]{0,79}+[0-9@_])[\p{L}\w@][\p{L}\w@.+-]{4,78}[\p{L}\w]"
    r")(?![\p{L}\w@])"
)

# Number of characters searched for context words on each side of a mention.
_CONTEXT_CHARS = 60

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = (
    f"aggregate(transform(split(reverse({_DIGITS}), ''), (digit, place) -> "
    "int(digit) * (1 + place % 2)), 0, (total, term) -> total + IF(term > 9, term - 9, term))"
)
_IS_VALID = f"""CASE kind
    WHEN 'ip' THEN forall(split(value, '[.]'), part -> (try_cast(part AS INT) <= 255) IS TRUE)
    WHEN 'card' THEN IF(length({_DIGITS}) BETWEEN 13 AND 19, {_LUHN_SUM} % 10 = 0, false)
    WHEN 'phone' THEN length({_DIGITS}) BETWEEN 9 AND 15
    ELSE true END"""


@dataclass(frozen=True)
class PersonalDataFindings:
    """Results of ``find_personal_data``.

    ``documents`` has one row per input row: ``doc_id`` and its ``spans``, each with ``kind``,
    ``start``, ``end`` (in code points, end exclusive), ``is_seed`` and ``confidence``. Spans are
    sorted by kind (``SEED_FORMATS`` order, then other kinds by name) and then by start offset.
    ``patterns`` lists each trusted ``pattern``, and ``identifiers`` each accepted ``identifier``
    that isn't in a standard format, both with their ``kind`` and ``confidence``.
    """

    documents: DataFrame
    patterns: DataFrame
    identifiers: DataFrame


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    rounds: int = 3,
    min_confidence: float = 0.7,
    min_share: float = 0.1,
) -> PersonalDataFindings:
    """Find the seeds in every text, then bootstrap more identifiers for up to ``rounds`` rounds.

    Seeds are the leftmost non-overlapping matches of each format. IP octets must be at most 255,
    cards must have 13 to 19 digits and pass the Luhn check, and phone numbers must have 9 to 15
    digits. Invalid matches are dropped without retry. ``known`` can supply extra seeds of any kind,
    such as customer numbers, as rows of ``identifier`` and ``kind``.

    A pattern's confidence is the summed confidence of its distinct identifiers of one kind, divided
    by its distinct identifier count plus one, so duplicate documents add no evidence. An identifier
    inherits the confidence of its best trusted pattern if trusted patterns make up at least
    ``min_share`` of its contexts, which filters out common numbers. Ties go to the kind that sorts
    last. Every mention of an accepted identifier becomes a span unless it overlaps a seed.

    Null and empty texts have no spans. Duplicate rows each get their own spans.
    """
    if rounds < 1:
        raise ValueError("rounds must be positive")
    scanned = stage(_scan(docs).withColumn("row", F.monotonically_increasing_id()))
    mentions = stage(_extract_mentions(scanned))
    occurrences = mentions.select(
        "identifier", "kind", F.explode("patterns").alias("pattern")
    )
    edges = stage(
        summarize(occurrences, ["pattern", "identifier", "kind"], mentions="count(*)")
    )

    valid_known = (
        edges.limit(0) if known is None else known.dropna(subset=["identifier", "kind"])
    )
    seeds = valid_known.selectExpr(
        "lower(identifier) AS identifier", "kind", "1D AS confidence"
    )
    scores = stage(_select_most_confident_kind(seeds, "identifier"))
    prev_total_confidence = 0
    for _ in range(rounds):
        patterns = stage(
            _score_patterns(edges, scores).filter(f"confidence >= {min_confidence}")
        )
        discovered = _score_identifiers(edges, patterns, min_share)
        scores = stage(
            _select_most_confident_kind(discovered.unionByName(seeds), "identifier")
        )
        total_confidence = scores.agg(F.sum("confidence")).first()[0] or 0
        if total_confidence <= prev_total_confidence + 1e-9:
            break
        prev_total_confidence = total_confidence
    return PersonalDataFindings(
        _build_document_spans(scanned, mentions, scores), patterns, scores
    )


def _scan(docs: DataFrame) -> DataFrame:
    """Extract each row's ``matches`` for every format, with context up to the adjacent matches."""
    formats = [*SEED_FORMATS.items(), (None, _CANDIDATE_FORMAT)]
    # Every format requires one of these characters, so skip texts that contain none.
    search_text = F.when(F.col("text").rlike("[0-9@_]"), sanitize_text()).otherwise("")
    texts = docs.select("doc_id", search_text.alias("text"))
    match_cols = {}
    for i, (_, regex) in enumerate(formats):
        match_cols[f"values{i}"] = F.regexp_extract_all("text", F.lit(regex), 0)
        match_cols[f"gaps{i}"] = F.split("text", regex)

    def build_matches(format_idx: int, kind: str | None) -> Column:
        gaps = F.col(f"gaps{format_idx}")
        return F.transform(
            f"values{format_idx}",
            lambda value, pos: F.struct(
                F.lit(kind).cast("string").alias("kind"),
                value.alias("value"),
                F.length(gaps[pos]).alias("gap"),
                F.right(gaps[pos], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[pos + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    all_matches = F.concat(
        *(build_matches(i, kind) for i, (kind, _) in enumerate(formats))
    )
    return texts.withColumns(match_cols).select("doc_id", all_matches.alias("matches"))


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return valid seeds and the candidates that don't overlap them, with offsets and patterns.

    Candidates have a null ``kind``. Each window partition is limited to one document's matches.
    """
    matches = scanned.select("row", F.posexplode("matches")).select(
        "row", "pos", "col.*"
    )
    window = over(["row", "kind"], "pos", "ROWS UNBOUNDED PRECEDING")
    with_end = with_sql_columns(
        matches.repartition("row"), end=f"sum(gap + length(value)) {window}"
    )
    valid = with_sql_columns(with_end, start="end - length(value)").filter(_IS_VALID)

    preceding = over(["row"], "start", "RANGE UNBOUNDED PRECEDING")
    following = over(["row"], "start DESC", "RANGE UNBOUNDED PRECEDING")
    overlaps = (
        f"max(IF(kind IS NULL, NULL, end)) {preceding} > start "
        f"OR min(IF(kind IS NULL, NULL, start)) {following} < end"
    )
    mentions = with_sql_columns(valid, overlaps=overlaps).filter(
        "kind IS NOT NULL OR overlaps IS NOT TRUE"
    )

    def tokenize(column: str) -> str:
        return f"regexp_extract_all(lower({column}), {text(r'\p{L}+')}, 0)"

    tokenized = with_sql_columns(
        mentions, before=f"reverse({tokenize('before')})", after=tokenize("after")
    )
    templates = (
        "get(before, 0), ' _'",
        "get(before, 1), ' ', get(before, 0), ' _'",
        "get(before, 0), ' _ ', get(after, 0)",
        "'_ ', get(after, 0), ' ', get(after, 1)",
    )
    patterns = f"array_compact({array(f'concat({template})' for template in templates)}) AS patterns"
    return tokenized.selectExpr(
        "row", "kind", "start", "end", "lower(value) AS identifier", patterns
    )


def _select_most_confident_kind(scored: DataFrame, key: str) -> DataFrame:
    best = summarize(scored, [key], best="max(struct(confidence, kind))")
    return best.select(key, "best.kind", "best.confidence")


def _score_patterns(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each pattern's most likely ``kind`` and the corresponding ``confidence``."""
    scored_edges = lookup_join(
        edges, scores.withColumnRenamed("kind", "believed"), ["identifier"]
    )
    votes = scored_edges.selectExpr(
        "pattern",
        "coalesce(kind, believed) AS kind",
        "IF(kind IS NULL, coalesce(confidence, 0), 1) AS belief",
    )
    by_kind = summarize(
        votes, ["pattern", "kind"], belief="sum(belief)", size="count(*)"
    )
    totals = summarize(
        by_kind, ["pattern"], best="max(struct(belief, kind))", size="sum(size)"
    )
    confidence = "round(best.belief / (size + 1), 9) AS confidence"
    return totals.filter("best.kind IS NOT NULL").selectExpr(
        "pattern", "best.kind", confidence
    )


def _score_identifiers(
    edges: DataFrame, patterns: DataFrame, min_share: float
) -> DataFrame:
    """Score candidates for which trusted patterns make up at least ``min_share`` of contexts."""
    contexts = lookup_join(
        edges.filter("kind IS NULL").drop("kind"), patterns, ["pattern"]
    )
    scored = summarize(
        contexts,
        ["identifier"],
        best="max(struct(confidence, kind))",
        share="sum(IF(kind IS NULL, 0, mentions)) / sum(mentions)",
    )
    accepted = scored.filter(f"share > 0 AND share >= {min_share}")
    return accepted.select("identifier", "best.kind", "best.confidence")


def _build_document_spans(
    scanned: DataFrame, mentions: DataFrame, scores: DataFrame
) -> DataFrame:
    scored = lookup_join(
        mentions, scores.withColumnRenamed("kind", "believed"), ["identifier"]
    )
    accepted = with_sql_columns(
        scored,
        is_seed="kind IS NOT NULL",
        confidence="IF(kind IS NULL, confidence, 1)",
        kind="coalesce(kind, believed)",
    ).filter("kind IS NOT NULL")
    kinds = array(map(text, reversed(SEED_FORMATS)))
    span = "struct(kind, start, end, is_seed, confidence)"
    ranked = f"sort_array(collect_list(struct(-array_position({kinds}, kind), {span} AS span)))"
    spans_by_row = summarize(accepted, ["row"], spans=f"{ranked}.span")
    joined = scanned.select("row", "doc_id").join(spans_by_row, "row", "left")
    return joined.selectExpr("doc_id", "coalesce(spans, array()) AS spans")
