"""Source mixing and token files."""

import os
import zlib

import numpy as np
import pytest

from tokenlake.llm import mixing, queries, token_files
from tokenlake.sources.paths import scratch_dir


def test_targets_are_filled_by_weight_up_to_the_cap(spark):
    sizes = {None: 10, "a": 1000, "b": 5000, "c": 20, "d": 0}
    rows = [(s, n, w) for (s, n), w in zip(sizes.items(), (2, 5, 2, 1, 5))]
    got = {r.source: r.target for r in mixing.mixing_rates(spark.createDataFrame(rows, "source string, source_size bigint, weight int")).collect()}
    assert got == {None: 30.0, "c": 60.0, "d": 0.0, "a": 3000.0, "b": pytest.approx(6030 - 3090)}


def test_mix_comes_near_its_targets_and_repeats(spark, documents, no_documents):
    rows = [(i, "w " * (i % 7 + 1), f"s{min(i % 9, 4)}") for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    drawn = mixing.draw_mix(docs)
    taken = drawn.selectExpr("doc.source", "size * copies as taken", "target", "copies").groupBy("source").agg({"taken": "sum", "target": "max", "copies": "max"})
    for r in taken.collect():
        assert r["sum(taken)"] == pytest.approx(r["max(target)"], rel=0.05) and r["max(copies)"] <= 3
    assert sorted(mixing.mix(docs).collect()) == sorted(mixing.mix(docs).collect())
    assert mixing.mix(documents).columns == documents.columns
    assert mixing.draw_mix(documents).count() == documents.count()
    assert mixing.mix(no_documents).count() == 0


def test_token_files_round_trip(spark, documents, no_documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    out = scratch_dir(spark, "tokens-test")
    token_files.write_tokens(documents, path, 2, out, chunk_ids=1000)
    got = {r.doc_id: r for r in token_files.read_tokens(spark, out).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32, bytes(got[i].ids)) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4
    empty = scratch_dir(spark, "tokens-test")
    token_files.write_tokens(no_documents, path, 2, empty)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_pieces_give_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_files.PieceEncoder(path)
    for text in [" a", "a ", "a  b", "a \n b", "\n\na\n", "it's 12,5\tx y  　z", "\0 a", "a\r\nb", "x\x1cy z", " ", "<|endoftext|> a"]:
        assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("n", [0, 1, 999, 5000])
def test_planes_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert (token_files.unpack(*token_files.pack(ids, block=1000)) == ids).all()


def test_encoder_forgets_pieces_and_stays_right():
    encoder = token_files.PieceEncoder(queries.tokenizer_file(), limit=4)
    texts = ["a b c d e f g", "g f é\nb a x  y", "", "a b h i j k", "k j a\n\nb c"] * 2
    for text in texts:
        ids, sizes = encoder.encode([text, "a"])
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[: sizes[0]].tolist() == whole
        assert len(encoder.places) < 20
