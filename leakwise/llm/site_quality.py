"""Quality of documents from their own text and from the site and section they come from.

A logistic regression on text measures, learned from labelled documents, gives each document its own
evidence. Sites share their documents' evidence by empirical Bayes: a site's rate of good documents is
shrunk toward the rate of all documents, and a section's rate toward that of its site. How strongly
follows from how much the rates of sites, and of sections, differ beyond chance. A document's score
joins its own evidence to the rate of its section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwise.llm.byte_arrays import Texts, slices
from leakwise.llm.line_quality import measure
from leakwise.session import checkpoint_root

MEASURES = 8

#: Parts of a page that nobody reads, and tags at which a line ends.
UNSEEN = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
LINE_TAGS = r"(?i)</?(?:title|p|div|li|ul|ol|h[1-6]|br|tr|table|nav|header|footer|section|article|body)\b[^>]*>"
#: Character references and what they stand for; the ampersand comes last, so that none is read twice.
REFERENCES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def text_measures(texts: Texts) -> np.ndarray:
    """One row of MEASURES numbers per text."""
    found, _ = measure(texts, 0, 100, 1.0)
    count = lambda flags: (s := np.concatenate([[0], np.cumsum(flags)]))[texts.offsets[1:]] - s[texts.offsets[:-1]]
    words, size = np.maximum(found["n_words"], 1), np.maximum(np.diff(texts.offsets), 1)
    data = texts.data
    columns = [
        np.log1p(found["n_words"]), found["word_chars"] / words / 10, np.minimum(found["n_symbols"] / words, 3),
        found["n_repeat_words"] / words, found["n_lost_words"] / words, np.minimum(count(data == 33) / words, 1),
        count((data >= 65) & (data <= 90)) / size, count((data >= 48) & (data <= 57)) / size,
    ]
    return np.stack(columns, 1)


def visible_text(html: Column) -> Column:
    """The text of a web page, a line for each block; null for null."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, UNSEEN, " "), LINE_TAGS, "\n"), r"<[a-zA-Z/!][^>]*>", "")
    for reference, sign in REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(sign))
    return F.trim(F.regexp_replace(text, r"\s*\n\s*", "\n"), F.lit(" \n"))


def host_of(url: Column) -> Column:
    """The host of a web address in lower case, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def section_of(url: Column) -> Column:
    """The first folder of a web address's path, such as /news; empty for pages at the top, null for broken addresses."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), r"^(/[^/]+)/", 1)


def _fit(rows: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, scales and weights of a logistic regression, by Newton steps."""
    mean, scale = rows.mean(0), rows.std(0) + 1e-9
    inputs = np.column_stack([np.ones(len(rows)), (rows - mean) / scale])
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (good - guess) - ridge * weights
        weights += np.linalg.solve((inputs * (guess * (1 - guess))[:, None]).T @ inputs + ridge * np.eye(len(weights)), slope)
    return mean, scale, weights


def _measured(docs: DataFrame, extra: str) -> DataFrame:
    """`docs` with the column `measures` in place of `text`; `extra` is the schema of its other columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            values = pa.FixedSizeListArray.from_arrays(pa.array(text_measures(texts).ravel()), MEASURES)
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != "text"}
            columns["measures"] = values.cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return docs.mapInArrow(run, f"{extra}, measures array<double>")


def _logit(rate: Column) -> Column:
    rate = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(rate / (1 - rate))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents a prior is worth, from the spread of the groups' rates around it."""
    chance = F.sum(prior * (1 - prior))
    row = groups.agg(F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("good") / F.col("n") - prior) ** 2).alias("spread"),
                     chance.alias("chance"), F.avg(prior * (1 - prior)).alias("variance")).first()
    between = max((row["spread"] or 0.0) - (row["chance"] or 0.0), 0.0) / max(row["n"] or 1, 1)
    return float(np.clip((row["variance"] or 0.0) / between if between else 1e6, 1.0, 1e6))


def site_quality(
    docs: DataFrame, labels: DataFrame, site: Column, section: Column, max_labels: int = 5000, least: float = 0.5, labelled: DataFrame | None = None
) -> DataFrame:
    """doc_id, evidence, site_rate, section_rate, score (0 to 1) and kept for each row of `docs`.

    `labels` has doc_id and quality (0 or 1); about `max_labels` of them, chosen by doc_id, teach the
    text model. They belong to the texts of `labelled` (doc_id, text), or of `docs` if not given. Rows with a null site or section form a site or section of their own. Null texts
    count as empty. Without labels the evidence is 0.5 for all. `kept` is score >= `least`.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("good"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labels.where(share * max(labels.count(), 1) < max_labels)
    # The sample is bounded by max_labels.
    known = docs if labelled is None else labelled
    learned = _measured(known.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("good", "text"), "good double").toPandas()
    weights = (np.zeros(MEASURES), np.ones(MEASURES), np.zeros(MEASURES + 1))
    if len(learned):
        weights = _fit(np.stack(learned.measures), learned.good.to_numpy())
    mean, scale, (bias, *slopes) = weights

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), site.cast("string").alias("site"), section.cast("string").alias("section"), "text")
    measured = _measured(named, "doc_id long, site string, section string")
    total = sum((F.get("measures", F.lit(i)) - float(m)) * float(w / s) for i, (m, s, w) in enumerate(zip(mean, scale, slopes))) + float(bias)
    evidence = measured.select("doc_id", "site", "section", (1 / (1 + F.exp(-total))).alias("evidence")).checkpoint()

    sections = evidence.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")).checkpoint()
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    whole = sites.agg((F.sum("good") / F.sum("n")).alias("rate")).first()["rate"] or 0.5
    strength = _strength(sites, F.lit(whole))
    sites = sites.select(F.col("site").alias("of_site"), ((F.col("good") + strength * whole) / (F.col("n") + strength)).alias("site_rate"))
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).drop("of_site")
    strength = _strength(sections, F.col("site_rate"))
    rate = (F.col("good") + strength * F.col("site_rate")) / (F.col("n") + strength)
    rates = sections.select(F.col("site").alias("s"), F.col("section").alias("t"), "site_rate", rate.alias("section_rate"))
    joined = evidence.join(rates, F.col("site").eqNullSafe(F.col("s")) & F.col("section").eqNullSafe(F.col("t")))
    score = 1 / (1 + F.exp(-(_logit(F.col("evidence")) + _logit(F.col("section_rate")) - _logit(F.lit(whole)))))
    return joined.select("doc_id", "evidence", "site_rate", "section_rate", score.alias("score"), (score >= least).alias("kept"))
