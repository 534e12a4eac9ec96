"""Exact token counts, computed without a shuffle or any transfer of token IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlens.llm.columns import map_batches, sanitize_text
from deedlens.llm.vocabulary import Vocabulary, make_encoder_provider


def token_count(vocabulary: Vocabulary, text: str = "text") -> Column:
    """Return a column with the token count of each text, or 0 for null or empty text.

    An Arrow UDF splits the texts at safe boundaries, encodes the segments in batches of similar
    byte size, and returns only their summed lengths. A span with no safe boundary is encoded
    whole, so the count always matches the tokenizer library's.
    """
    get_encoder = make_encoder_provider(vocabulary)
    return map_batches(
        lambda texts: get_encoder().lengths(texts), "bigint", sanitize_text(text)
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) to each row.

    Null and empty texts have 0 bytes and 0 tokens. Rows are not deduplicated.
    """
    size_columns = {
        "n_bytes": F.octet_length(sanitize_text()).cast("bigint"),
        "n_tokens": token_count(vocabulary),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
