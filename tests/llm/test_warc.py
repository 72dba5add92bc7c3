"""Archives written and read back, whole and with made-up damage."""

import gzip
import hashlib
import random

from spokewise.llm.warc import archived_pages, read_archive, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string, block int"


def record(payload: bytes, digest: str | None = None) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha256:{digest or hashlib.sha256(payload).hexdigest()}\r\n"
    return head.encode() + f"Content-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


def test_round_trip(spark, tmp_path):
    rng = random.Random(6)
    long = ["<p>é" + "x" * rng.randint(100, 400) for _ in range(5)]
    rows = [(i, f"http://a/{i}\n?q", rng.choice([*long, "short", "", None, "a\r\n\r\nWARC/1.1\r\nb" * 20])) for i in range(200)]
    rows += [(None, None, long[0]), (None, None, "only null ids" * 20), (3, None, rows[3][2]), (-5, "u", long[1])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    path = str(tmp_path / "archives")
    write_archives(docs, path)
    found = archived_pages(read_archives(spark, path)).collect()
    first = {}
    for page, _, html in rows:
        if page is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, page), page)
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        refers = first.get(html) if first.get(html) != page else None
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers))
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, expected))


def test_damage_is_skipped_and_reported():
    good = [record(b"payload %d" % i) for i in range(6)]
    data = good[0] + b"made-up noise" + good[1] + good[2][:-9] + good[3] + record(b"x", "00") + gzip.compress(good[4]) + gzip.compress(good[5])[:30]
    found = list(read_archive(data))
    assert [r.block for r in found if not r.problem] == [b"payload 0", b"payload 1", b"payload 3", b"payload 4"]
    assert [r.problem for r in found if r.problem] == ["no version line", "length does not fit", "digest does not fit", "member is cut off"]
    assert [r.start for r in found] == [0, *(r.end for r in found[:-1])] and found[-1].end == len(data)


def test_damaged_member_loses_only_itself():
    members = [gzip.compress(record(b"made-up text %d" % i * 50)) for i in range(5)]
    broken = bytearray(members[2])
    broken[20] ^= 255
    found = list(read_archive(b"".join([*members[:2], bytes(broken), *members[3:]])))
    assert sum(not r.problem for r in found) == 4 and [bool(r.problem) for r in found] == [False, False, True, False, False]


def test_records_before_the_damage_of_a_member_are_kept():
    rng = random.Random(3)
    data = b"".join(record(rng.randbytes(3000)) for _ in range(200))
    member = bytearray(gzip.compress(data))
    member[len(member) // 2 :] = bytes(1000)
    found = list(read_archive(bytes(member) + record(b"made-up last")))
    assert sum(not r.problem for r in found) > 60 and sum(bool(r.problem) for r in found) >= 1
    assert found[-1].block == b"made-up last"


def test_damage_in_a_written_archive_costs_only_the_records_it_hits(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, "u", rng.randbytes(rng.randint(50, 2000)).hex(), "x", 1) for i in range(1000)]
    write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), str(tmp_path / "archives"))
    file = max((tmp_path / "archives").glob("part-*"), key=lambda f: f.stat().st_size)
    data = bytearray(file.read_bytes())
    written = gzip.decompress(data).count(b"WARC/1.1\r\n")
    data[len(data) // 10] ^= 255
    data[len(data) // 2 : len(data) // 2 + 10] = b"made-up no"
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "copy").write_bytes(data)
    found = read_archives(spark, str(tmp_path / "damaged")).collect()
    pages = {r["headers"]["warc-record-id"]: bytes(r["payload"]).decode() for r in found if not r["problem"]}
    assert written > 300 and len(pages) >= written - 4 and set(pages.values()) <= {r[2] for r in rows}
    assert 1 <= sum(r["problem"] is not None for r in found) <= 2


def test_files_are_bounded_in_bytes_and_take_long_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("spokewise.llm.warc.BLOCKS_PER_FILE", 2)
    rows = [(i, "u", random.Random(i).randbytes(1_500_000).hex(), "x", 1) for i in range(6)] + [(9, "u", "long " * 4_000_000, "x", 1)]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), path)
    assert len(list((tmp_path / "archives").glob("part-*"))) >= 2
    found = read_archives(spark, path).collect()
    assert sorted(len(r["payload"]) for r in found) == [3_000_000] * 6 + [20_000_000] and not any(r["problem"] for r in found)


def test_empty_inputs(spark, tmp_path):
    assert list(read_archive(b"")) == []
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert archived_pages(read_archives(spark, str(tmp_path / "none"))).count() == 0
