"""Jobs that fit and apply learned token models: vectors, taggers, entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.spans import is_blank
from quarry.operators import matchers as M
from quarry.operators import tagging as G
from quarry.operators import text as T
from quarry.operators.sentence_tagger import SentenceTagger, tag_together
from quarry.operators.spelling import with_dictionary_forms
from quarry.operators.tagger import TokenTagger
from quarry.plans.corpus import corpus_tokens
from quarry.plans.documents import _stored_texts, _texts, phrases, zip_lists
from quarry.sources.tables import fresh_dir, read_table
from quarry.sources.writers import materialize, write_csv

VECTOR_NAME = "word_vectors"
CORPUS_KEYS = ["file_name", "sent_idx"]
DOC_SENT_KEYS = ["doc_id", "sent_idx"]
TEXT_SENT_KEYS = ["text_id", "sent_idx"]
# Optimizer steps of the taggers fitted on short texts; more don't change their tags.
TEXT_STEPS = 20


def word_vectors(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The supplied word vectors and their width (read from one row)."""
    vec = read_table(spark, root, "word_vectors").select("word", "vector")
    first = vec.select(F.size("vector")).first()
    return vec, int(first[0]) if first else 0


def embed_words(spark: SparkSession, root: str) -> DataFrame:
    """Every document token with its supplied vector (lower-cased lookup), zeros when unknown."""
    vec, width = word_vectors(spark, root)
    toks = T.tokenize(read_table(spark, root, "doc_texts"))
    side = vec.select(F.col("word").alias("_w"), F.col("vector").alias("_v"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), width)
    return toks.join(side, F.lower("token") == F.col("_w"), "left").select(
        "doc_id",
        "tok_idx",
        F.lower("token").alias("word"),
        F.col("_v").isNotNull().alias("known"),
        F.coalesce("_v", zeros).alias("vector"),
    )


def vector_coverage_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source: tokens, tokens with a supplied vector, and their share."""
    src = T.unique_documents(read_table(spark, root, "doc_texts").select("doc_id", "source"))
    agg = embed_words(spark, root).join(src, "doc_id").groupBy("source").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count_if("known").alias("n_known")
    )
    return agg.withColumn("share_known", F.col("n_known") / F.col("n_tokens").cast("double"))


def embed_in_context(spark: SparkSession, root: str) -> DataFrame:
    """A context vector per token: its supplied vector blended with its neighbours'.

    Weights are 1/2 for the token and 1/4 for each neighbour present in the
    document, renormalised; unknown words contribute zeros.
    """
    emb = embed_words(spark, root)
    w = Window.partitionBy("doc_id").orderBy("tok_idx")
    prev, nxt = F.lag("vector").over(w), F.lead("vector").over(w)
    staged = emb.select("doc_id", "tok_idx", "word", "vector", prev.alias("_p"), nxt.alias("_n"))
    wsum = F.lit(0.5) + F.when(F.col("_p").isNotNull(), 0.25).otherwise(0.0) + F.when(F.col("_n").isNotNull(), 0.25).otherwise(0.0)
    p = F.coalesce("_p", F.col("vector"))
    n = F.coalesce("_n", F.col("vector"))
    pw = F.when(F.col("_p").isNotNull(), 0.25).otherwise(0.0)
    nw = F.when(F.col("_n").isNotNull(), 0.25).otherwise(0.0)
    mixed = F.zip_with(
        F.zip_with("vector", p, lambda a, b: a * 0.5 + b * pw),
        n,
        lambda a, b: ((a + b * nw) / wsum).cast("float"),
    )
    return staged.select("doc_id", "tok_idx", "word", mixed.alias("vector"))


def split_files(tokens: DataFrame, share: float = 0.8, by_layout: bool = False) -> tuple[DataFrame, DataFrame]:
    """Train on files whose name sorts into the first ``share``, at least one; test on the rest.

    With ``by_layout`` each layout's files are split by themselves, so that all of them are tested.
    """
    layout = F.substring_index(F.substring_index("file_name", "/", -1), "_", 1) if by_layout else F.lit("")
    names = tokens.select("file_name", layout.alias("_layout")).distinct()
    rank = F.row_number().over(Window.partitionBy("_layout").orderBy("file_name"))
    n = F.count(F.lit(1)).over(Window.partitionBy("_layout"))
    marks = names.select("file_name", (rank <= F.greatest(F.floor(n * share), F.lit(1))).alias("_train"))
    marked = tokens.join(marks, "file_name")
    return marked.where("_train").drop("_train"), marked.where(~F.col("_train")).drop("_train")


def fit_corpus_tagger(spark: SparkSession, root: str, train: DataFrame, label: str = "label", with_vectors: bool = True, cased: bool = False) -> TokenTagger:
    vec, width = word_vectors(spark, root) if with_vectors else (None, 0)
    return TokenTagger.fit(
        train, CORPUS_KEYS, label, vec, VECTOR_NAME if with_vectors else "none", width, cased=cased
    )


def held_out_quality(spark: SparkSession, root: str, tagger: TokenTagger, test: DataFrame) -> DataFrame:
    """Span-level metrics of ``tagger`` on held-out corpus tokens."""
    vec, _ = word_vectors(spark, root) if tagger.vector_width else (None, 0)
    pred = tagger.tag(test, CORPUS_KEYS, vec).withColumn("label", F.col("tag"))
    return G.evaluate_spans(G.tags_to_spans(test), G.tags_to_spans(pred))


def train_tagger(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit the tagger on the first 80% of corpus files of each layout; report quality on the rest.

    Returns one row per entity type found in the test files plus 'micro';
    the fitted tagger is saved with its label set and vector settings.
    """
    toks, _ = corpus_tokens(spark, root)
    train, test = split_files(toks, by_layout=True)
    tagger = fit_corpus_tagger(spark, root, train)
    tagger.save(model_dir or fresh_dir(spark, "tagger"))
    quality = held_out_quality(spark, root, tagger, test)
    gold_types = G.tags_to_spans(test).select("label").distinct()
    typed = quality.join(gold_types, "label", "left_semi")
    micro = quality.where(F.col("label") == "micro")
    return typed.unionByName(micro).select("label", "precision", "recall", "f1")


def corpus_tagger(spark: SparkSession, root: str, cased: bool = False, with_vectors: bool = True) -> TokenTagger:
    """A tagger fitted on every accepted corpus token."""
    toks, _ = corpus_tokens(spark, root)
    return fit_corpus_tagger(spark, root, toks, with_vectors=with_vectors, cased=cased)


def tag_entities(spark: SparkSession, root: str) -> DataFrame:
    """One IOB tag and its probability for every document token."""
    tagger = corpus_tagger(spark, root)
    vec, _ = word_vectors(spark, root)
    toks = T.tokenize(read_table(spark, root, "doc_texts"))
    return tagger.tag(toks, ["doc_id"], vec).select("doc_id", "tok_idx", "tag", "confidence")


def classify_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive token labels from surface features only (no sentences, no vectors)."""
    tagger = corpus_tagger(spark, root, cased=True, with_vectors=False)
    toks = T.tokenize(read_table(spark, root, "doc_texts"))
    return tagger.tag(toks, ["doc_id"]).select("doc_id", "tok_idx", "token", F.col("tag").alias("label"), "confidence")


def tagged_spans(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Spans of tagged document tokens with code-point offsets and mean confidence."""
    return G.tags_to_spans(tagged.withColumn("label", F.col("tag")), keys)


def word_tokens(tokens: DataFrame) -> DataFrame:
    """Corpus tokens cut into words as documents are, since a product's whole name may be one token."""
    keys = [*CORPUS_KEYS, "place"]
    words = T.token_rows(tokens.withColumnRenamed("tok_idx", "place"), keys, "token", carry=["label"])
    order = Window.partitionBy(*CORPUS_KEYS).orderBy("place", "tok_idx")
    label = F.when(F.col("tok_idx") > 0, F.regexp_replace("label", "^B-", "I-")).otherwise(F.col("label"))
    return words.select(*CORPUS_KEYS, (F.row_number().over(order) - 1).alias("tok_idx"), "token", label.alias("label"))


def texts_without_products(spark: SparkSession, root: str) -> DataFrame:
    """``tagged_texts`` as corpus tokens, which name companies but no products."""
    label = F.when(F.col("label").endswith("-ORG"), F.col("label")).otherwise("O")
    return labelled_sentences(spark, root).select(
        F.concat(F.lit("text "), "text_id").alias("file_name"), "sent_idx", "tok_idx", "token", label.alias("label")
    )


def product_ner(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Train, save and reload the product tagger, then extract spans from documents.

    The tagger learns from all corpus files, and from ``tagged_texts`` what running text without
    products looks like.  Precision, recall and F1 per label, written beside the model, are those
    of a tagger fitted on the first 80% of files, on the rest.  A span without any letter is a
    date or number and left out.
    """
    toks, _ = corpus_tokens(spark, root)
    toks = materialize(word_tokens(toks), spark, "corpus-words")
    plain = texts_without_products(spark, root)
    train, test = split_files(toks)
    path = model_dir or fresh_dir(spark, "product-tagger")
    fit_corpus_tagger(spark, root, toks.unionByName(plain)).save(f"{path}/model")
    held_out_quality(spark, root, fit_corpus_tagger(spark, root, train.unionByName(plain)), test).write.parquet(f"{path}/quality")
    vec, width = word_vectors(spark, root)
    loaded = TokenTagger.load(spark, f"{path}/model", VECTOR_NAME, width)
    docs = T.tokenize_sentences(read_table(spark, root, "doc_texts"))
    found = document_entities(loaded.tag(docs, DOC_SENT_KEYS, vec), _texts(spark, root))
    return found.where(F.col("text").rlike(r"\p{L}"))


def contract_token_grid(spark: SparkSession, root: str, first_only: bool = False, out_dir: str | None = None) -> DataFrame:
    """Tokens beside their tags, found dates and matched phrases, zipped by position.

    Written as CSV with a header and nulls as two double quotes; the output
    folder must not exist yet.
    """
    docs = _stored_texts(spark, root).where(~is_blank(F.col("text")))
    toks = T.token_rows(docs, ["doc_id"], "text")
    tagger = corpus_tagger(spark, root)
    vec, _ = word_vectors(spark, root)
    tagged = tagger.tag(toks.select("doc_id", "tok_idx", "token"), ["doc_id"], vec)
    dates = M.match_dates(docs).unionByName(M.resolve_relative_dates(docs))
    if first_only:
        w = Window.partitionBy("doc_id").orderBy("begin")
        dates = dates.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    hits = M.match_phrases(docs, phrases(spark, root))
    grid = zip_lists(
        {
            "token": toks.select("doc_id", F.col("tok_idx").alias("pos"), F.col("token").alias("v")),
            "tag": tagged.select("doc_id", F.col("tok_idx").alias("pos"), F.col("tag").alias("v")),
            "date": dates.select("doc_id", F.col("begin").alias("o1"), F.col("end").alias("o2"), F.col("value").alias("v")),
            "phrase": hits.select("doc_id", F.col("begin").alias("o1"), F.col("end").alias("o2"), F.col("text").alias("v")),
        }
    )
    grid = materialize(grid.select("doc_id", F.col("pos").cast("int").alias("pos"), "token", "tag", "date", "phrase"), spark, "token-grid-rows")
    write_csv(grid, out_dir or fresh_dir(spark, "token-grid"), header=True, null_as_quotes=True)
    return grid


def labelled_sentences(spark: SparkSession, root: str) -> DataFrame:
    """``tagged_texts`` as tokens in sentences, with their ``pos``, ``chunk`` and ``label``."""
    texts = read_table(spark, root, "tagged_texts")
    place = F.row_number().over(Window.partitionBy("text_id").orderBy("begin")) - 1
    toks = T.tokenize_sentences(texts, "text_id").withColumn("place", place)
    gold = texts.select("text_id", F.posexplode("tokens").alias("place", "gold"))
    return materialize(toks.join(gold, ["text_id", "place"]).select("text_id", "sent_idx", "tok_idx", "token", "gold.pos", "gold.chunk", "gold.label"), spark, "labelled")


def recognize_entities(spark: SparkSession, root: str) -> DataFrame:
    """Persons, organisations and locations named in documents: ``(doc_id, begin, end, text, label, confidence)``.

    The tagger is fitted on ``tagged_texts`` and decodes whole sentences.
    """
    tagger = SentenceTagger.fit(labelled_sentences(spark, root), TEXT_SENT_KEYS, cased=True, max_iter=TEXT_STEPS)
    tagged = tagger.entity_tokens(T.split_sentences(read_table(spark, root, "doc_texts")), DOC_SENT_KEYS)
    return document_entities(tagged, _texts(spark, root))


def document_entities(tagged: DataFrame, texts: DataFrame) -> DataFrame:
    """The spans of tagged tokens in documents' sentences, as the documents write them."""
    spans = tagged_spans(tagged, DOC_SENT_KEYS).drop("text")
    covered = F.substring("text", F.col("begin") + 1, F.col("end") - F.col("begin") + 1)
    return spans.join(texts, "doc_id").select("doc_id", "begin", "end", covered.alias("text"), "label", "confidence")


def simple_stem(word: F.Column) -> F.Column:
    """Strip one common English suffix when at least three letters remain."""
    return F.regexp_replace(word, r"^(\p{L}{3,}?)(?:ing|edly|ed|ies|es|s|ly)$", "$1")


def explain_document(spark: SparkSession, root: str) -> DataFrame:
    """A row per document token with all that is known of it.

    ``mended`` is the token without a misspelling and ``lemma`` its base form, both by
    ``lexicon``; ``stem`` is the lemma without a common ending.  ``pos``, ``chunk`` and
    ``entity`` come from taggers fitted on ``tagged_texts``, which read the mended words.
    """
    labelled = labelled_sentences(spark, root)
    docs = T.tokenize_sentences(read_table(spark, root, "doc_texts"))
    docs = materialize(with_dictionary_forms(docs, read_table(spark, root, "lexicon")), spark, "dictionary-forms")
    docs = docs.withColumnsRenamed({"token": "written", "mended": "token"})
    taggers = {
        column: SentenceTagger.fit(labelled, TEXT_SENT_KEYS, label, cased=True, max_iter=TEXT_STEPS)
        for column, label in {"pos": "pos", "chunk": "chunk", "entity": "label"}.items()
    }
    docs = tag_together(docs, DOC_SENT_KEYS, taggers)
    return docs.select(
        "doc_id", "sent_idx", "tok_idx", "begin", "end", F.col("written").alias("token"), F.col("token").alias("mended"),
        "lemma", simple_stem(F.col("lemma")).alias("stem"), *(F.col(f"{column}.tag").alias(column) for column in taggers),
    )
