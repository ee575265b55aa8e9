"""Repeated windows of lines against brute force."""

from texts import prose
from tidewatch.llm import linededup


def slow(rows):
    """Texts without lines that an earlier window covers; rows in order of doc_id."""
    seen, out = set(), []
    for _, text in rows:
        lines, gone = text.split("\n"), set()
        for k in range(len(lines) - 2):
            window = tuple(lines[k:k + 3])
            if "".join(window).strip(" "):
                if window in seen:
                    gone |= {k, k + 1, k + 2}
                seen.add(window)
        out.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    return out


def test_against_brute_force(documents):
    shared = [f"shared line {k}" for k in range(12)]
    rows = [(k, "\n".join([prose(k, 5), *shared[k % 5: k % 5 + k], prose(k + 1, 5), "", "", ""])) for k in range(12)]
    rows += [(20, "\n".join(["again"] * 9)), (21, "\n".join(["again"] * 4)), (22, "again\nagain"), (23, "a\nb\nc"), (24, "a\nb\nc")]
    found = linededup.remove_repeats(documents(rows), ("before", "removed")).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == slow(rows)
    assert [r["before"] for r in found] == [t.count("\n") + 1 for _, t in rows]
    assert found[-1]["text"] == "" and found[-1]["removed"] == 3


def test_odd_rows_stay_as_they_are(documents, odd_rows):
    docs = documents(odd_rows)
    found = linededup.remove_repeats(docs)
    assert found.columns == docs.columns
    assert found.exceptAll(docs).count() == 0 and found.count() == docs.count()
    assert linededup.remove_repeats(documents([])).count() == 0
