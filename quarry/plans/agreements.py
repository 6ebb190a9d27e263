"""Jobs on agreements and letters: who can be reached where, which dates matter, what to hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import matchers as M
from quarry.operators import text as T
from quarry.operators.nearby import in_sentences, joined_spans, replaced, with_last_before, without_overlaps
from quarry.plans.documents import _stored_texts, documents, match_catalog_products, phrases
from quarry.plans.models import recognize_entities
from quarry.sources.tables import fresh_dir, read_table
from quarry.sources.writers import materialize, write_delimited_lines, write_tab_lines

SENTENCE = ["doc_id", "sent_idx"]


def contact_directory(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The people named in documents with the e-mail addresses, phone numbers and street addresses given for them.

    A contact belongs to the last person named before it in its sentence.  Also written as
    text, one tab-separated line per entry.
    """
    people = recognize_entities(spark, root).where("label = 'PER'").select("doc_id", "begin", "end", "text")
    directory = materialize(directory_of(_stored_texts(spark, root), people), spark, "directory")
    write_tab_lines(directory, directory.columns, out_dir or fresh_dir(spark, "directory-text"))
    return directory


def directory_of(docs: DataFrame, people: DataFrame) -> DataFrame:
    """``(name, kind, value, n_mentions, n_docs)`` from documents and the spans of people named in them."""
    sentences = T.sentence_rows(docs, ["doc_id"])
    contacts = in_sentences(M.extract_contacts(docs).select("doc_id", "begin", "end", "kind", "value"), sentences)
    owned = with_last_before(contacts, in_sentences(people, sentences), SENTENCE)
    name = F.regexp_replace("owner.text", r"\s+", " ").alias("name")
    return owned.groupBy(name, "kind", "value").agg(
        F.count(F.lit(1)).alias("n_mentions"), F.countDistinct("doc_id").alias("n_docs")
    )


def key_dates(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Each date of a document with the last dictionary term before it in its sentence."""
    sentences = T.sentence_rows(docs, ["doc_id"])
    dates = M.match_dates(docs).unionByName(M.resolve_relative_dates(docs))
    hits = M.match_phrases(docs, terms).select("doc_id", "begin", "end", "phrase")
    owned = with_last_before(in_sentences(dates, sentences), in_sentences(hits, sentences), SENTENCE)
    return owned.select(
        "doc_id", "begin", "end", "text", F.col("value").alias("date"),
        F.col("owner.phrase").alias("term"), F.col("owner.begin").alias("term_begin"),
    )


def contract_key_dates(spark: SparkSession, root: str) -> DataFrame:
    """The dates of agreements, each with the term it is given for, such as "renewal date"."""
    return key_dates(_stored_texts(spark, root), phrases(spark, root))


def contract_register(spark: SparkSession, root: str, today: str = M.DEFAULT_ANCHOR.strftime("%Y/%m/%d")) -> DataFrame:
    """One row per agreement with a key date: companies named, all key dates, and what is due next after ``today``."""
    pair = F.struct("date", "term")
    dates = contract_key_dates(spark, root).groupBy("doc_id").agg(F.array_sort(F.collect_set(pair)).alias("dates"))
    orgs = recognize_entities(spark, root).where("label = 'ORG'")
    named = orgs.groupBy("doc_id", F.regexp_replace("text", r"\s+", " ").alias("name")).agg(F.min("begin").alias("begin"))
    companies = named.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("begin", "name"))).alias("named"))
    titles = documents(spark, root).select("doc_id", "title")
    due = F.filter("dates", lambda d: d["date"] >= today)
    rows = titles.join(dates, "doc_id").join(companies, "doc_id", "left").withColumn("next_date", F.get(due, F.lit(0))["date"])
    return rows.select(
        "doc_id", "title", F.coalesce(F.transform("named", lambda n: n["name"]), F.array().cast("array<string>")).alias("companies"),
        F.transform("dates", lambda d: F.struct(d["term"].alias("term"), d["date"].alias("date"))).alias("key_dates"),
        "next_date",
        F.transform(F.filter("dates", lambda d: F.coalesce(d["date"] == F.col("next_date"), F.lit(False))), lambda d: d["term"]).alias("next_terms"),
    )


def redacted(docs: DataFrame) -> DataFrame:
    """``(doc_id, redacted, n_email, n_phone, n_address)``: contacts replaced by markers such as ``[EMAIL]``.

    Contacts that share characters become one marker, that of the first (then longest) one.
    """
    found = M.extract_contacts(docs).select("doc_id", "begin", "end", "kind")
    kinds = list(M.CONTACT_KINDS)
    counts = found.groupBy("doc_id").agg(*(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds))
    marker = F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias("marker")
    spans = joined_spans(found).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("begin", "end", marker))).alias("spans"))
    rows = docs.join(spans, "doc_id", "left").join(counts, "doc_id", "left")
    return rows.select(
        "doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(replaced(F.col("text"), F.col("spans"))).alias("redacted"),
        *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in kinds),
    )


def redact_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents without e-mail addresses, phone numbers and street addresses, so that they can be shared."""
    return redacted(_stored_texts(spark, root))


# Entity types of a corpus by what a catalogue mention is.
PRODUCT_TYPES = {"sku": "PRODUCT-SKU", "name": "PRODUCT-DESC"}


def labelled_products(tokens: DataFrame, mentions: DataFrame) -> DataFrame:
    """``tokens`` of sentences with an IOB ``label`` for the product mentions, taken longest first.

    A mention that crosses a sentence's end, or shares a token with one already taken, is left out.
    """
    ends = tokens.groupBy(*SENTENCE).agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    inside = in_sentences(mentions.select("doc_id", "begin", "end", "kind").distinct(), ends)
    order = [F.desc(F.col("end") - F.col("begin")), F.col("begin"), F.desc("kind")]  # sku before name
    taken = without_overlaps(inside, order, SENTENCE)
    types = F.create_map(*(F.lit(x) for pair in PRODUCT_TYPES.items() for x in pair))
    # By document, as its tokens lie together already: joined by place they would all be shuffled.
    entry = F.struct("begin", F.struct("begin", "end", types[F.col("kind")].alias("type")))
    by_begin = taken.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(entry)).alias("_mentions"))
    marked = tokens.join(by_begin, "doc_id", "left").withColumn("mention", F.col("_mentions")[F.col("begin")]).drop("_mentions")
    running = Window.partitionBy(*SENTENCE).orderBy("tok_idx").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("mention", ignorenulls=True).over(running)
    prefix = F.when(F.col("mention").isNotNull(), "B-").otherwise("I-")
    label = F.when(F.col("end") <= F.col("_last.end"), F.concat(prefix, "_last.type")).otherwise("O")
    return marked.withColumn("_last", last).withColumn("label", F.coalesce(label, F.lit("O"))).drop("_last", "mention")


def documents_to_conll(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Documents as a tagged corpus whose labels are the catalogue products that they mention.

    Written as text too: a document marker before each document and a blank line after each sentence.
    """
    tokens = T.tokenize_sentences(read_table(spark, root, "doc_texts"))
    labelled = labelled_products(tokens, match_catalog_products(spark, root))
    out = materialize(labelled.select(*SENTENCE, "tok_idx", "token", "label"), spark, "labelled-documents")
    write_labelled(out, out_dir or fresh_dir(spark, "labelled-documents-text"))
    return out


def write_labelled(tokens: DataFrame, path: str) -> None:
    """Corpus text of labelled document tokens, in order of document, sentence and token."""
    tags = F.when(F.col("label") == "O", "-X- -X-").otherwise("NNP I-NP")
    lines = tokens.select(*SENTENCE, F.col("tok_idx").alias("seq"), F.concat_ws(" ", "token", tags, "label").alias("line"))
    ends = tokens.groupBy(*SENTENCE).agg((F.max("tok_idx") + 1).alias("seq"), F.lit("").alias("line"))
    heads = tokens.select("doc_id").distinct().select(
        "doc_id", F.lit(-1).alias("sent_idx"), F.lit(0).alias("seq"), F.lit("-DOCSTART- -X- -X- O").alias("line")
    )
    write_delimited_lines(lines.unionByName(ends).unionByName(heads), ["line"], path, order=[*SENTENCE, "seq"])
