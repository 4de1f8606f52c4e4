"""BPE encoding and decoding that produces the same token ids as the `tokenizers` library.

Spark counts the corpus's words. The most frequent are compiled with their ids into a `Lexicon`, which every executor
fetches once and memory-maps. Other words go through the full BPE merges, so lexicon size affects only speed.
"""

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers import Tokenizer

from ardoise.llm.arrays import to_list_array, from_list_array, take_lists
from ardoise.llm.lexicon import Lexicon
from ardoise.llm.merges import Merges
from ardoise.llm.pretokens import PATTERN, PreTokenizer
from ardoise.llm.texts import (
    find_frequent_words,
    apply_text_udf,
    slice_by_size,
    with_text_columns,
)
from ardoise.sources.filesystem import FileSystem
from ardoise.sources.scratch import get_scratch_root

LEXICON_WORDS = 50_000
LEXICON_WORD_BYTES = range(1, 65)

# The pre- and post-processing config that a word-end BPE tokenizer file must have.
_SUPPORTED_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
    "decoder": None,
}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Codec:
    """An executor-side tokenizer. It is only valid in the Spark application where `build_codec` created it."""

    pre_tokenizer: PreTokenizer
    merges: Merges
    tokens: pa.Array
    lexicon_file: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Each distinct word is looked up or merged once."""
        words = self.pre_tokenizer.split(texts)
        in_lexicon, ids, offsets = Lexicon.open(
            SparkFiles.get(self.lexicon_file)
        ).translate(words.distinct)
        merged_ids, merged_offsets = self.merges.encode(
            words.distinct.filter(~in_lexicon)
        )
        ids, offsets = np.concatenate([ids, merged_ids]), np.concatenate(
            [offsets[:-1], len(ids) + merged_offsets]
        )
        list_indices = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                in_lexicon.sum() + np.cumsum(~in_lexicon),
            )
            - 1
        )
        ids, offsets = take_lists(ids, offsets, list_indices[words.codes])
        return to_list_array(ids, offsets[words.offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode valid ids to space-separated tokens, as `tokenizers` does when no decoder is configured."""
        values, offsets = from_list_array(ids)
        return pc.binary_join(to_list_array(self.tokens.take(values), offsets), " ")


def build_codec(
    docs: DataFrame, tokenizer_path: str, lexicon_words: int = LEXICON_WORDS
) -> Codec:
    """Build a word-end BPE codec and distribute a lexicon of the `lexicon_words` most frequent words in `docs`.

    The codec can encode any text, whether or not it appears in `docs`, which may be empty.
    """
    config = _read_tokenizer(tokenizer_path)
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    pre_tokenizer = PreTokenizer(list(special_tokens))
    merges = Merges.of(config["model"])
    words = find_frequent_words(
        docs, pre_tokenizer.split, LEXICON_WORD_BYTES, lexicon_words
    )
    entries = dict(
        zip(
            words,
            to_list_array(*merges.encode(pa.array(words, pa.binary()))).to_pylist(),
        )
    )
    entries |= {
        pre_tokenizer.word_for(token): [token_id]
        for token, token_id in special_tokens.items()
    }

    spark = docs.sparkSession
    filename = f"lexicon-{uuid.uuid4().hex}.bin"
    # Executors added later also fetch the file, so it must outlive any scratch scope.
    fs = FileSystem(spark, get_scratch_root(spark))
    fs.publish(f"{fs.root}/{filename}", Lexicon.compile(entries).to_bytes())
    spark.sparkContext.addFile(fs.uri(f"{fs.root}/{filename}"))
    id_to_token = {
        token_id: token
        for token, token_id in (config["model"]["vocab"] | special_tokens).items()
    }
    return Codec(
        pre_tokenizer,
        merges,
        pa.array([id_to_token[i] for i in range(len(id_to_token))]),
        filename,
    )


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add the token `ids` of each untruncated `text`; empty for null or empty text. No rows are merged or dropped.

    No special tokens are added, but any that appear in the text are encoded as their ids.
    """
    return docs.withColumn("ids", apply_text_udf(codec.encode, "array<int>"))


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Add the text `decoded` from `ids`, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in slice_by_size(4 * ids.value_lengths().to_numpy()):
                yield codec.decode(ids[chunk])

    valid_ids = F.filter(
        coalesce("ids", array()),
        lambda token_id: token_id.between(0, len(codec.tokens) - 1),
    )
    return df.withColumn("decoded", arrow_udf(decode_batches, "string")(valid_ids))


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Run `decode(encode(docs))` in a single Python pass, adding the ids and the text as a model will see it."""

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return with_text_columns(
        docs, encode_and_decode, {"ids": "array<int>", "decoded": "string"}
    )


def _read_tokenizer(path: str) -> dict:
    """Load a config in the current `tokenizers` format. Raise ValueError if its ids cannot be reproduced exactly."""
    config = json.loads(Tokenizer.from_file(path).to_str())
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        model["type"] != "BPE"
        or any(config[step] != expected for step, expected in _SUPPORTED_STEPS.items())
        or any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    ):
        raise ValueError(f"{path} is not a lower-casing, word-end BPE tokenizer")
    return config
