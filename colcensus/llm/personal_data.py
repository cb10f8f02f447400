"""Personal data in texts: checked formats, and further spans picked by boosted trees.

Addresses, IP addresses, card and phone numbers with a known format that pass
their check are always reported. Generators also propose what no check covers:
phone numbers without a country code, national id numbers and addresses with a
spelled-out "at". Their spans may overlap, and a plain number is proposed as
more than one kind. Boosted trees score each proposal by its kind, its format
and the text around it; the best of those that overlap is reported if it scores
at least the threshold.

The trees learn from made-up numbers of known meaning, put between words of the
documents: personal ones, and dates, amounts, versions or order numbers. So the
labels don't depend on the checks. The threshold is set on examples that trained
no tree, so that ``PRECISION`` of what scores as high is personal.

The trees are turned into plain column expressions, so finding and redacting work
row by row with Spark's own functions, over whole texts and without a shuffle.
Positions count characters from 0, ends excluded. NULL is an empty text.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colcensus.session import materialise

#: Documents whose words surround the examples, and the number of examples.
SAMPLE, EXAMPLES = 2000, 8000
PRECISION = 0.98
CONTEXT = 24

# Each starts where a run of its characters does or where the last match ended, so no start is tried in vain.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
#: Kinds of all spans: those that have a check, and those that only trees pick.
ALL_KINDS = (*KINDS, "id")

_PLAIN = "[0-9]{7,12}"
#: Kind and format of what may be personal data. None has letters or digits right before or after it.
GENERATORS = tuple((ALL_KINDS.index(kind), rf"(?<![\p{{L}}0-9+])(?:{pattern})(?![\p{{L}}0-9])") for kind, pattern in (
    ("email", r"[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++"),
    ("phone", r"(?:1[ .-])?(?:\([0-9]{2,5}\)[ -]?|[0-9]{3}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}"),
    ("phone", r"\(?0[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,5}+"),
    ("phone", r"[0-9]{3,4}[ .-][0-9]{4}"),
    ("phone", _PLAIN),
    ("id", r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"),
    ("id", r"[0-9]{7,8}-?[A-Z]|[A-Z]{2} ?[0-9]{2} ?[0-9]{2} ?[0-9]{2} ?[A-D]"),
    ("id", r"[12] [0-9]{2} [0-9]{2} [0-9]{2} [0-9]{3} [0-9]{3}(?: [0-9]{2})?"),
    ("id", _PLAIN)))

PHONE_CUE = r"(?i)(phone|tel|call|fax|mobil|móvil|llam|appel|anruf|handy|cell)"
ID_CUE = r"(?i)(\bssn|social|soziale|national id|identi|id card|passport|passeport|pasaporte|ausweis|steuer|\bdni\b|\bnie\b)"
#: Made-up examples: ``#`` stands for a digit and ``X`` for a letter.
PERSONAL = {
    "email": ("xena.X# (at) mail.example", "X.novak[at]post.example", "X## (at) host (dot) example"),
    "phone": ("(###) ###-####", "(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "1-###-###-####", "0## #### ####",
              "0#### ######", "0# ## ## ## ##", "0###/#######", "0## #######", "(0##) #######"),
    "id": ("###-##-####", "###-##-####", "### ## ####", "########X", "XX ## ## ## X", "1 ## ## ## ### ### ##"),
}
#: Personal only after words that say so.
UNCLEAR = ("#######", "########", "#########", "##########", "###########", "###-####", "### ####")
NEUTRAL = ("20##-0#-1#", "0#.1#.20##", "0#/1#/19##", "1#-0#-20##", "20##-20##", "19## 20##", "201#0#1#", "### ### ###", "#.###.###", "0#.##", "0.####",
           "978-#-####-####-#", "0#.##.##", "0# ## ##", "####.####", "#### ####", "0#-##", "###.###.###", "### 20##", "### 19##")
CUES = {
    "email": ("", "mail ", "write to "),
    "phone": ("phone ", "Tel. ", "call ", "mobile: ", "fax ", "Telefon ", "móvil ", "appelez le "),
    "id": ("SSN ", "social security number ", "national id ", "passport ", "DNI ", "Steuer-ID ", "Ausweis ", "identity card "),
    "none": ("", "", "", "in 2015 ", "the 12 ", "order ", "invoice ", "in ", "total ", "version ", "ISBN ", "row "),
}

SPANS = "array<struct<start:int,end:int,found:string>>"


def _matches(text: str, pattern: str, needs: str = "") -> Column:
    """``start, end, found`` of every match in column ``text``; texts without ``needs`` have none."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        return F.struct(end.alias("at"), F.array_append(seen["spans"], F.struct(
            start.alias("start"), end.alias("end"), pair["found"].alias("found"))).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"), found.alias("found"))
    none = F.array().cast(SPANS)
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda x: x["spans"])
    return F.when(F.contains(text, F.lit(needs)) & F.col(text).rlike(pattern), spans).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _small_parts(found: Column) -> Column:
    def at_most_255(part: Column) -> Column:
        number = F.ltrim(part, F.lit("0"))
        return (F.length(number) < 3) | (F.length(number) == 3) & (number <= "255")

    return F.forall(F.split(found, r"\."), at_most_255)


def _luhn(found: Column) -> Column:
    backwards = F.reverse(_digits(found))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(backwards, at, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(at % 2 == 0, twice).otherwise(digit)

    size = F.length(backwards)
    return F.when(size.between(13, 19), F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add) % 10 == 0).otherwise(False)


def with_checked(documents: DataFrame) -> DataFrame:
    """Add the checked finds of each kind to ``documents``, as columns named after ``KINDS``; ``text`` is never NULL."""
    return (documents.withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("email", _matches("text", EMAIL, "@"))
            .withColumn("ip", F.filter(_matches("text", IP, "."), lambda s: _small_parts(s["found"])))
            .withColumn("card", F.filter(_matches("text", CARD), lambda s: _luhn(s["found"])))
            .withColumn("phone", F.filter(_matches("text", PHONE, "+"),
                                          lambda s: F.length(_digits(s["found"])).between(9, 15))))


def _features(span: Column) -> list[Column]:
    """Kind and format of a proposal and the text around it, as numbers."""
    found, text = span["found"], F.col("text")
    before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
    after = F.substring(text, span["end"] + 1, F.lit(2))
    return [span["kind"], F.length(_digits(found)), F.length(found),
            *(F.length(found) - F.length(F.replace(found, F.lit(c))) for c in ".- (/"),
            *(F.length(F.regexp_extract(found, group, 0)) for group in ("[0-9]+", "[0-9]+(?=[^0-9]*$)")),
            *(F.when(x, 1).otherwise(0) for x in (
                found.startswith("0"), found.rlike(r"^(?:19|20)[0-9]{2}(?:[^0-9]|[01][0-9][0-3][0-9]$)"),
                found.rlike(r"[^0-9](?:19|20)[0-9]{2}$"), before.rlike(PHONE_CUE), before.rlike(ID_CUE),
                before.rlike(r"[0-9][./-]$|\)[ -]?$"), before.rlike("[0-9] $"), after.rlike(r"^[ ./-][0-9]")))]


def _proposals(checked: DataFrame) -> DataFrame:
    """Add ``proposed``: the generators' spans that no checked find overlaps, with their ``features``."""
    def of_kind(kind: int, pattern: str) -> Column:
        return F.transform(_matches("text", pattern), lambda s: F.struct(
            F.lit(kind).alias("kind"), *(s[c].alias(c) for c in ("start", "end", "found"))))

    def new(span: Column) -> Column:
        return ~reduce(Column.__or__, (F.exists(k, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"])) for k in KINDS))

    def described(span: Column) -> Column:
        return F.struct(*(span[c].alias(c) for c in ("kind", "start", "end")),
                        F.array(*(f.cast("double") for f in _features(span))).alias("features"))

    spans = checked.withColumn("proposed", F.concat(*(of_kind(*g) for g in GENERATORS)))
    return spans.withColumn("proposed", F.transform(F.filter("proposed", new), described))


@dataclass(frozen=True)
class Node:
    """A split of a tree, or a leaf with its ``value``."""

    value: float
    feature: int = -1
    low: Node | None = None
    high: Node | None = None

    def column(self, features: Column) -> Column:
        if self.low is None:
            return F.lit(self.value)
        return F.when(F.get(features, F.lit(self.feature)) <= self.value, self.low.column(features)).otherwise(
            self.high.column(features))


@dataclass(frozen=True)
class Trees:
    weighted: tuple[tuple[float, Node], ...] = ()
    threshold: float = 0.0

    def margin(self, features: Column) -> Column:
        return sum((w * tree.column(features) for w, tree in self.weighted), F.lit(0.0))


def _node(java) -> Node:
    if java.subtreeDepth() == 0:
        return Node(java.prediction())
    return Node(java.split().threshold(), java.split().featureIndex(), _node(java.leftChild()), _node(java.rightChild()))


def _examples(around: list[str]) -> list[tuple]:
    """``number, text, kind, start, end`` of made-up examples between the words of ``around``; ``kind`` is -1 for neutral ones."""
    r, rows = random.Random(0), []
    for number in range(EXAMPLES):
        kind = r.choice(("email", "phone", "phone", "id", "id", "none", "none", "none"))
        cue = kind
        if kind == "none":
            form = r.choice(NEUTRAL + UNCLEAR)
        elif kind != "email" and r.random() < 0.3:
            form = r.choice(UNCLEAR[:5] if kind == "id" else UNCLEAR)
        else:
            form = r.choice(PERSONAL[kind])
            cue = r.choice((kind, "none"))
        found = "".join(r.choice("0123456789") if c == "#" else r.choice("ABCD") if c == "X" else c for c in form)
        words = [w for w in r.choice(around).split(" ") if not set(w) & set("0123456789([")]  # what these mean is not known
        half = len(words) // 2
        before = " ".join([*words[:half], r.choice(CUES[cue])])
        rows.append((number, f"{before}{found} {' '.join(words[half:])}", ALL_KINDS.index(kind) if kind != "none" else -1,
                     len(before), len(before) + len(found)))
    return rows


def fit(documents: DataFrame) -> Trees:
    """Boosted trees and their threshold, from examples between words of up to ``SAMPLE`` documents."""
    heads = documents.select("doc_id", F.left("text", F.lit(2 * CONTEXT)).alias("head")).where("head IS NOT NULL")
    around = [r.head for r in heads.orderBy(F.xxhash64("doc_id", "head"), "head").limit(SAMPLE).collect()]
    made = documents.sparkSession.createDataFrame(_examples(around or [""]), "number int, text string, kind int, start int, end int")
    rows = _proposals(with_checked(made)).select("number", "kind", "start", "end", F.explode("proposed").alias("span"))
    meant = reduce(Column.__and__, (F.col(c) == F.col(f"span.{c}") for c in ("kind", "start", "end")))
    rows = materialise(rows.select((F.col("number") % 3 != 0).alias("training"), meant.cast("int").alias("label"),
                                   F.col("span.features").alias("values")).coalesce(8), "personal_data_examples")
    training = rows.where("training").select("label", array_to_vector("values").alias("features"))
    model = GBTClassifier(maxIter=12, maxDepth=5, stepSize=0.3, seed=1).fit(training)
    trees = Trees(tuple((w, _node(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)))
    scored = rows.where("NOT training").groupBy(trees.margin(F.col("values")).alias("margin")).agg(
        F.sum("label").alias("personal"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("margin")).collect()  # at most one row for each example
    personal = n = 0
    threshold = None
    for row in scored:
        personal, n = personal + row.personal, n + row.n
        if personal >= PRECISION * n and row.margin > 0:  # over 0, personal is the likelier meaning
            threshold = row.margin
    return Trees() if threshold is None else Trees(trees.weighted, threshold)


def _best(scored: Column) -> Column:
    """Of spans in order of their starts, those that no overlapping one outdoes."""
    none = F.array().cast("array<struct<kind:int,start:int,end:int,margin:double>>")

    def add(kept: Column, span: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        better = F.when(span["margin"] > last["margin"], F.array_append(F.slice(kept, 1, F.size(kept) - 1), span)).otherwise(kept)
        return F.when(last["end"] > span["start"], better).otherwise(F.array_append(kept, span))

    return F.aggregate(scored, none, add)


def find(documents: DataFrame, trees: Trees) -> DataFrame:
    """Add the checked finds by kind, and ``added``: further spans ``kind, start, end`` that the trees picked."""
    checked = with_checked(documents)
    if not trees.weighted:
        return checked.withColumn("added", F.array().cast("array<struct<kind:int,start:int,end:int>>"))

    def scored(span: Column) -> Column:
        return F.struct(*(span[c].alias(c) for c in ("kind", "start", "end")), trees.margin(span["features"]).alias("margin"))

    def by_start(a: Column, b: Column) -> Column:
        return F.coalesce(*(F.nullif(x, F.lit(0)) for x in (a["start"] - b["start"], b["end"] - a["end"])), a["kind"] - b["kind"])

    picked = F.array_sort(F.filter(F.transform("proposed", scored), lambda s: s["margin"] >= trees.threshold), by_start)
    return _proposals(checked).withColumn("added", F.transform(_best(picked), lambda s: F.struct(
        *(s[c].alias(c) for c in ("kind", "start", "end"))))).drop("proposed")


def all_checked() -> Column:
    """The checked finds of all kinds as ``kind, start, end``, by kind and start."""
    def numbered(k: int) -> Column:
        return F.transform(KINDS[k], lambda s: F.struct(
            F.lit(k).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(*map(numbered, range(len(KINDS))))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, ALL_KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(documents: DataFrame, trees: Trees) -> DataFrame:
    """``documents`` with every find in ``text`` replaced by its kind in brackets; NULL texts stay NULL."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in ALL_KINDS))

    def cut(done: Column, span: Column) -> Column:
        more = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]), F.get(names, span["kind"]))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], more).otherwise(done["text"]).alias("text"))

    in_order = F.array_sort(F.concat(all_checked(), "added"), lambda a, b: F.coalesce(
        F.nullif(a["start"] - b["start"], F.lit(0)), b["end"] - a["end"]))
    found = find(documents.select(F.struct(*documents.columns).alias("row"), F.col("text").alias("text")), trees)
    clean = F.aggregate(in_order, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                        lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return found.select("row", F.when(F.col("row.text").isNotNull(), clean).alias("clean")).select(
        *(F.col("clean").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))
