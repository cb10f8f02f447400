"""The upload content model: held-out accuracy on uploads built here, odd uploads kept."""

import random

from colcensus.operators import content_model as CM
from tests.conftest import make_tables

WORDS = ["the", "report", "was", "sent", "to", "every", "team", "before", "noon", "and",
         "nobody", "read", "it", "again", "über", "café", "weekly", "notes"]


def _delimited(rng, upload_id, n):
    rows = ["handle,device_id,device_type,device_os,country"]
    for i in range(n):
        handle = "-1" if rng.random() < 0.2 else f"h_{rng.randint(1, 50)}"
        rows.append(f"{handle},d_{rng.randint(1, 999)},phone,os_{rng.randint(1, 4)},c_{rng.randint(1, 9)}")
    return [(upload_id, k, v) for k, v in enumerate(rows)]


def _text(rng, upload_id, n):
    rows = []
    for _ in range(n):
        if rng.random() < 0.1:
            rows.append("")
        else:
            rows.append(" ".join(rng.choice(WORDS) for _ in range(rng.randint(3, 14))))
    return [(upload_id, k, v) for k, v in enumerate(rows)]


def _tables(spark):
    rng = random.Random(7)
    uploads, lines = [], []
    for i in range(1, 51):
        if i % 2:
            uploads.append((i, f"export_{i}.csv"))
            lines += _delimited(rng, i, rng.randint(5, 40))
        else:
            uploads.append((i, f"notes_{i}.txt"))
            lines += _text(rng, i, rng.randint(5, 40))
    # Odd uploads: delimited rows under a name without extension, an empty upload,
    # a one-line text upload with CRLF ends.
    uploads += [(101, "Devices Export"), (102, "empty.csv"), (103, "todo.md")]
    lines += _delimited(rng, 101, 30)
    lines += [(103, 0, "call the office, then the bank\r")]
    return make_tables(spark, uploads, lines)


def test_held_out_accuracy_and_odd_uploads(spark):
    u, l = _tables(spark)
    scores, model = CM.content_kind_model(u, l)
    assert model is not None
    rows = {r.upload_id: r for r in scores.collect()}
    assert len(rows) == 53  # every upload keeps its row
    acc = {r.split: (r.n_uploads, r.accuracy) for r in CM.held_out_accuracy(scores).collect()}
    n_test, test_accuracy = acc["test"]
    assert n_test >= 5 and test_accuracy >= 0.9
    assert rows[102].n_lines is None and rows[102].p_delimited is None
    assert rows[101].predicted_delimited is True and rows[101].name_matches_content is False
    assert rows[103].n_lines == 1 and rows[103].p_delimited is not None


def test_features_match_python(spark):
    u, l = make_tables(spark, [(1, "a.csv")], [(1, 0, "a,b"), (1, 1, "1 2,3\r"), (1, 2, "")])
    f = CM.content_features(l).collect()[0]
    assert f.n_lines == 3
    assert abs(f.mean_commas - 2 / 3) < 1e-12
    # characters without CR: 3 + 5 + 0; one space, three digits, two letters
    assert abs(f.space_share - 1 / 8) < 1e-12
    assert abs(f.digit_share - 3 / 8) < 1e-12
    assert abs(f.letter_share - 2 / 8) < 1e-12
    assert abs(f.blank_share - 1 / 3) < 1e-12
    assert abs(f.comma_line_share - 2 / 3) < 1e-12


def test_no_training_uploads_gives_null_predictions(spark):
    u, l = make_tables(spark, [(1, "a.csv")], [])
    scores, model = CM.content_kind_model(u, l)
    assert model is None
    r = scores.collect()[0]
    assert r.p_delimited is None and r.split in ("train", "test")


def test_saved_model_scores_the_same(spark, tmp_path):
    from pyspark.ml import PipelineModel

    u, l = _tables(spark)
    features = CM.content_features(l)
    scores, model = CM.content_kind_model(u, l, features)
    model.write().overwrite().save(str(tmp_path / "model"))
    again = CM.apply_content_model(PipelineModel.load(str(tmp_path / "model")),
                                   CM.labelled_uploads(u, features))
    first = {r.upload_id: r.p_delimited for r in scores.collect()}
    second = {r.upload_id: r.p_delimited for r in again.collect()}
    assert first.keys() == second.keys()
    assert all((first[k] is None and second[k] is None) or abs(first[k] - second[k]) < 1e-12 for k in first)
