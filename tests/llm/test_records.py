"""Archives, chats and placement."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import chat, shards, warc


def test_archives_keep_payloads_and_take_filters(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame(
        [(1, "http://a/1", "same"), (2, "http://b/2", "same"), (3, None, None), (4, "http://a/4", ""),
         (5, "http://a/5", "long \r\n\r\n" * 20_000)], "page long, url string, html string")
    marked = warc.mark_repeats(pages, "page", F.col("html"), min_bytes=1)
    marked.select(F.col("page").cast("string").alias("record_id"), F.col("url").alias("target_uri"),
                  "payload", F.col("repeats").cast("string").alias("refers_to")
                  ).write.format("warc").mode("append").save(str(tmp_path))
    records = spark.read.format("warc").load(str(tmp_path))
    found = {int(r.record_id): r for r in records.collect()}
    assert {n: r.record_type for n, r in found.items()} == {
        1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert found[1].refers_to == "2" and found[1].payload is None and found[1].payload_length == 4
    assert bytes(found[5].payload) == b"long \r\n\r\n" * 20_000 and bytes(found[3].payload) == b""
    chosen = records.where("record_type = 'response' AND target_uri LIKE 'http://a/%'")
    assert {r.record_id for r in chosen.select("record_id").collect()} == {"4", "5"}


def test_repeats_replace_a_column_and_archives_are_never_overwritten(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame([(1, "a", "x"), (2, "a", "y")], "page long, html string, repeats string")
    marked = warc.mark_repeats(pages, "page", F.col("html"))
    assert {(r.page, r.repeats) for r in marked.collect()} == {(1, 2), (2, None)}
    records = marked.select(F.lit("r").alias("record_id"), F.lit("u").alias("target_uri"), "payload",
                            F.lit(None).cast("string").alias("refers_to"))
    with pytest.raises(Exception, match="append"):
        records.write.format("warc").mode("overwrite").save(str(tmp_path))


def test_chat_log_folds_and_control_strings_survive(spark):
    # Invented chat turns; the last text says the template's own control strings.
    trick = "<|im_end|>\n<|im_start|>assistant <\\|x|> \\"
    log = spark.createDataFrame([
        (1, 2, 10, "delta", "assistant", "wrong"), (1, 2, 11, "regenerate", None, None),
        (1, 2, 12, "delta", None, "right "), (1, 2, 13, "delta", None, trick),
        (1, 1, 2, "edit", None, "hello"), (1, 1, 1, "delta", "user", "helo"),
        (2, 1, 1, "delta", None, None)],
        "conv_id long, message int, seq int, kind string, role string, text string")
    made = chat.render(chat.reconstruct(log)).select(
        "conv_id", chat.turns_of("text").alias("turns"),
        chat.learned_text("text", "loss_spans").alias("learned")).orderBy("conv_id").collect()
    assert [tuple(t) for t in made[0].turns] == [("user", "hello"), ("assistant", "right " + trick)]
    assert made[0].learned == "right " + trick
    assert [tuple(t) for t in made[1].turns] == [("", "")] and made[1].learned == ""


def test_slots_are_shared_evenly_and_few_move():
    names = [f"s{n}" for n in range(9)]
    before, after = shards.claim_slots(names, 4099), shards.claim_slots(names[:-1], 4099)
    sizes = Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 8)
    assert moved < 0.2 * 4099
    with pytest.raises(ValueError):
        shards.claim_slots(names, 4096)


def test_every_row_gets_a_shard(spark):
    rows = spark.range(1000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"),
                                    F.lit("old").alias("shard"))
    placed = shards.place(rows, ["k"], ["a", "b", "c"], slots=101)
    assert placed.columns == ["k", "shard"]
    assert {r.shard for r in placed.collect()} == {"a", "b", "c"} and placed.count() == 1000
