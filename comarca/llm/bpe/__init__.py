"""Streaming byte-level BPE encoding and decoding for text and token id columns.

Each task streams its texts through one encoder, one window at a time. Apart from the rows
themselves, memory usage is independent of text and word length. No shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit

from comarca.llm.batches import concat_bytes, iter_sub_batches
from comarca.llm.bpe.transducer import decode_stream, encode_stream, iter_windows
from comarca.llm.bpe.vocabulary import END_OF_TEXT, Vocabulary
from comarca.llm.documents import text_or_empty

WINDOW_BYTES = 2 << 20


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, window: int = WINDOW_BYTES
) -> DataFrame:
    """Tokenize each row's full ``text``, adding or replacing the ``token_ids`` column.

    The output matches the ``tokenizers`` library for any ``window`` size (in bytes). Special tokens
    are not added, but are recognized if they appear in the text. Null or empty text produces no
    tokens, and an empty DataFrame produces an empty result.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_sub_batches(batches):
            stream = encode_stream(
                vocabulary, iter_windows(concat_bytes(texts), window)
            )
            ids = np.concatenate(list(stream))
            end_positions = np.flatnonzero(ids == vocabulary.end_of_text)
            offsets = np.append(0, end_positions - np.arange(len(end_positions)))
            yield pa.ListArray.from_arrays(offsets, np.delete(ids, end_positions))

    terminated_text = concat(text_or_empty().cast("binary"), lit(END_OF_TEXT))
    # Mark the UDF nondeterministic, or Spark would rerun it for each expression that reads the ids.
    return docs.withColumn("token_ids", encode.asNondeterministic()(terminated_text))


def decode_documents(
    df: DataFrame, vocabulary: Vocabulary, window: int = WINDOW_BYTES
) -> DataFrame:
    """Decode each row's ``token_ids`` to text, adding or replacing the ``decoded`` column.

    Invalid UTF-8 becomes U+FFFD. Null and unknown ids are skipped; a null list gives empty text.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        streams = (
            decode_stream(vocabulary, iter_windows(ids.values or [], window))
            for ids in id_lists
        )
        return pa.array(map("".join, streams), pa.string())

    return df.withColumn("decoded", decode("token_ids"))
