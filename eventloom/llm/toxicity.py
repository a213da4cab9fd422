"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderators confirm toxic documents, and the rest are unlabelled. If a fraction ``prior`` of all
documents is toxic, the loss on non-toxic ones can be estimated without negative labels:

    risk = prior * mean(loss as toxic | confirmed)
           + max(0, mean(loss as non-toxic | all) - prior * mean(loss as non-toxic | confirmed))

Clamping the second term at zero keeps the model from driving it negative by overfitting.

Features are cues: words and word prefixes that are far more frequent in the confirmed documents
than in the corpus. Every other word is hashed into a bucket, whose weight is L1-regularized.
There is no built-in word list, so the model works in any language with training examples.

Exact duplicates count once, and a group of near-duplicates is capped at the weight of about ten
texts, so that heavily duplicated content cannot inflate the corpus frequency of its own words.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.letters import normalize_letters
from eventloom.llm.rows import (
    PASSTHROUGH_COLUMN,
    DOC_ID,
    pack_passthrough_columns,
    get_offsets_and_bytes,
    iter_chunk_slices,
    unpack_passthrough_columns,
    sanitize_text,
)
from eventloom.operators.lookup import join_lookup_table
from eventloom.workspace import materialize

MAX_CONFIRMED = 20_000

# A cue is a word with a trailing space, or a prefix of that string with one of these lengths.
_STEM_LENGTHS = (4, 5, 6, 7)
# Minimum log-likelihood ratio for a cue to count as overrepresented in confirmed documents.
_MIN_EVIDENCE = 6.0
_STEPS, _LEARNING_RATE = 300, 0.05
# Cue weights shrink towards their mean rather than 0, so that a rare cue counts about as much as any other.
_SHRINKAGE = 1e-4
# Number of hashed feature slots for lower-ranked cues and for non-cue words, respectively.
_SHARED_SLOTS, _WORD_BUCKETS = 1024, 1 << 15
# L1 penalty on bucket weights, scaled by prior / sqrt(number of confirmed texts).
_BUCKET_PENALTY = 0.1
# Most bucket weights stay at 0, so the full gradient is only computed at this step interval.
_STEPS_PER_SWEEP = 30
# Texts are near-duplicates if the MinHash values of their word bigrams all match in at least one LSH band.
_BANDS, _BAND_SIZE = 8, 4
_GROUP_WEIGHT = 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ToxicityModel(NamedTuple):
    """A linear classifier with two ``weights`` per feature slot (count and density), followed by the bias.

    The hash buckets occupy the first slots. ``cues`` maps each cue to its slot.
    """

    cues: dict[str, int]
    weights: np.ndarray


class _Features(NamedTuple):
    """A sparse feature matrix with one row per document. ``share`` holds the normalized sample weights.

    Each entry holds the two ``values`` of a ``slot``, which represents a hash bucket or one or more cues.
    """

    share: np.ndarray
    row: np.ndarray
    slot: np.ndarray
    values: tuple[np.ndarray, ...]

    @classmethod
    def of(
        cls, counts: pa.StructArray, num_slots: int, sample_weights: np.ndarray
    ) -> "_Features":
        """Build log-scaled count and density (count per 100 words) features from ``_iter_slot_counts`` output."""
        offsets, data = get_offsets_and_bytes(counts.field("entries"))
        entries = np.frombuffer(data[offsets[0] : offsets[-1]], _entry_dtype(num_slots))
        row_indices = np.repeat(
            np.arange(len(counts)), np.diff(offsets) // entries.itemsize
        )
        log_count = entries["log_count"].astype(np.float32)
        log_density = np.log1p(
            100
            * np.expm1(log_count)
            / counts.field("words").to_numpy().astype(np.float32)[row_indices]
        )
        return cls(
            sample_weights,
            row_indices,
            entries["slot"].astype(np.intp),
            (log_count, log_density),
        )

    def only(self, slot_mask: np.ndarray) -> "_Features":
        indices = np.flatnonzero(slot_mask[self.slot])
        return _Features(
            self.share,
            self.row[indices],
            self.slot[indices],
            tuple(value[indices] for value in self.values),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        terms = sum(
            weights[offset:-1:2][self.slot] * value
            for offset, value in enumerate(self.values)
        )
        margins = np.bincount(self.row, terms, len(self.share)) + weights[-1]
        return (1 + np.tanh(margins / 2)) / 2

    def mean_score(self, weights: np.ndarray) -> np.ndarray:
        """Return these rows' contribution to the mean score (the negative-class sigmoid loss), followed by its gradient."""
        scores = self.scores(weights)
        margin_gradients = scores * (1 - scores) * self.share
        entry_gradients = margin_gradients[self.row]
        gradients = [
            np.bincount(self.slot, entry_gradients * value, len(weights) // 2)
            for value in self.values
        ]
        return np.concatenate(
            [
                [(scores * self.share).sum()],
                np.column_stack(gradients).ravel(),
                [margin_gradients.sum()],
            ]
        )


def compute_duplicate_weights(docs: DataFrame) -> DataFrame:
    """Compute sample weights for texts with exact duplicates or many near-duplicates.

    Each row has the text hash (``lot``), the number of exact ``copies`` and their combined ``weight``.
    """

    @F.arrow_udf("array<long>")
    def compute_bands(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_minhash_bands(texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts)
            ]
        )

    text_bands = _with_text_hash(docs).select(
        "lot", compute_bands("text").alias("bands")
    )
    distinct_texts = materialize(
        text_bands.groupBy("lot", "bands").agg(F.count("*").alias("copies")),
        "text-bands",
    )
    band_members = distinct_texts.select(
        "lot", "copies", F.explode("bands").alias("band")
    )
    frequent_bands = (
        band_members.groupBy("band")
        .agg(F.count("*").alias("texts"))
        .filter(F.col("texts") > _GROUP_WEIGHT)
    )
    weights = (
        join_lookup_table(
            band_members, materialize(frequent_bands, "crowded-bands"), ["band"], "left"
        )
        .filter("copies > 1 OR texts IS NOT NULL")
        .groupBy("lot", "copies")
        .agg(F.coalesce(_GROUP_WEIGHT / F.max("texts"), F.lit(1.0)).alias("weight"))
    )
    return materialize(weights, "copy-weights")


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, copy_weights: DataFrame
) -> DataFrame:
    """Return one row per distinct labelled text: a ``doc_id``, its ``weight``, and ``toxic`` if any label is toxic."""
    text_hashes = docs.select(
        "doc_id", F.xxhash64(sanitize_text()).alias("lot")
    ).distinct()
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    text_labels = (
        text_hashes.join(doc_labels, "doc_id")
        .groupBy("lot")
        .agg(F.max(F.struct("toxic", "doc_id")).alias("label"))
    )
    return _with_duplicate_weights(
        materialize(text_labels.select("lot", "label.*"), "labelled-texts"),
        copy_weights,
    )


def sample_confirmed_documents(
    docs: DataFrame, toxic_ids: DataFrame, max_confirmed: int = MAX_CONFIRMED
) -> DataFrame:
    """Sample up to ``max_confirmed`` ``doc_id`` values from ``toxic_ids`` by hash and return their texts."""
    sampled_ids = (
        toxic_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_confirmed)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .select("text")
    )


def fit_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    *,
    max_confirmed: int = MAX_CONFIRMED,
    max_cues: int = 1024,
    shard_rows: int = 50_000,
    copy_weights: DataFrame | None = None,
) -> ToxicityModel:
    """Fit a model on the ``text`` of ``confirmed`` toxic documents and ``unlabelled`` ones with toxicity rate ``prior``.

    Training uses up to ``max_confirmed`` distinct confirmed texts and all unlabelled texts. The latter
    are partitioned into shards of about ``shard_rows`` distinct texts. One classifier is trained per
    shard against the confirmed texts, and their weights are averaged. If the prior is zero or either
    input contains no words, the model scores every text as ``prior``.

    No cue is dropped. The top ``max_cues`` get dedicated weights, and the rest are hashed into 1,024
    shared slots, which bounds the number of weights. There are at most five cues per distinct word
    in the confirmed texts.

    Texts are weighted by ``copy_weights``, which defaults to ``compute_duplicate_weights(unlabelled)``.
    The prior must use the same weighting, e.g. the weighted mean label from ``get_labelled_texts``.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share between 0 and 1")
    clipped_prior = min(max(prior, 1e-9), 1 - 1e-9)
    bias = np.log(clipped_prior / (1 - clipped_prior))
    copy_weights = (
        compute_duplicate_weights(unlabelled) if copy_weights is None else copy_weights
    )
    num_shards = -(-unlabelled.count() // shard_rows)
    unlabelled = _with_text_hash(unlabelled)
    confirmed = _with_text_hash(confirmed)
    sampled_hashes = F.broadcast(
        confirmed.select("lot").distinct().orderBy("lot").limit(max_confirmed)
    )
    confirmed = materialize(
        confirmed.join(sampled_hashes, "lot", "left_semi").dropDuplicates(["lot"]),
        "confirmed-toxic",
    )
    confirmed = _with_duplicate_weights(confirmed, copy_weights).withColumn(
        "copies", F.lit(1)
    )
    ranked_cues = (
        _rank_cues(confirmed, _with_duplicate_weights(unlabelled, copy_weights), prior)
        if prior
        else None
    )
    if ranked_cues is None:
        return ToxicityModel({}, np.append(np.zeros(2 * _WORD_BUCKETS), bias))

    cues = _assign_cue_slots(ranked_cues, max_cues)
    num_slots = _WORD_BUCKETS + len(set(cues.values()))
    positives = _with_feature_counts(
        confirmed.select("lot", "weight", "text"), cues, num_slots
    )
    broadcast_positives = confirmed.sparkSession.sparkContext.broadcast(
        positives.toArrow().sort_by("lot")
    )
    initial_weights = np.append(np.zeros(2 * num_slots), bias)

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = _minimize_risk(
            broadcast_positives.value, shard.sort_by("lot"), prior, initial_weights
        )
        return pa.table({"feature": np.arange(len(weights)), "weight": weights})

    averaged_weights = (
        _partition_by_shard(
            _with_feature_counts(unlabelled, cues, num_slots), copy_weights, num_shards
        )
        .groupBy("shard")
        .applyInArrow(train_shard, "feature long, weight double")
        # Each task emits a feature only once, so partial aggregation before this shuffle would only waste memory.
        .repartition("feature")
        .groupBy("feature")
        .agg(F.round(F.avg("weight"), 9).alias("weight"))
    )
    return ToxicityModel(
        cues, averaged_weights.toArrow().sort_by("feature")["weight"].to_numpy()
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each full text, with ``predicted`` set to 1 if it is at least ``threshold``.

    Null and empty texts score like any text without cues. Duplicate rows are preserved, and an empty
    input returns no rows. No shuffle is required.
    """

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        num_slots = len(model.weights) // 2
        chunks = (
            _Features.of(counts, num_slots, np.ones(len(counts)))
            for counts in _iter_slot_counts(texts, model.cues, num_slots)
        )
        return pa.array(
            np.concatenate([chunk.scores(model.weights) for chunk in chunks])
        )

    scored = docs.select(pack_passthrough_columns(keep), sanitize_text()).select(
        PASSTHROUGH_COLUMN, score_texts("text").alias("score")
    )
    return unpack_passthrough_columns(
        scored, "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select(sanitize_text()).withColumn("lot", F.xxhash64("text"))


def _with_duplicate_weights(texts: DataFrame, copy_weights: DataFrame) -> DataFrame:
    return join_lookup_table(texts, copy_weights, ["lot"], "left").fillna(
        1, ["copies", "weight"]
    )


def _partition_by_shard(
    feature_counts: DataFrame, copy_weights: DataFrame, num_shards: int
) -> DataFrame:
    """Return each distinct text hash (``lot``) with its ``counts``, ``weight`` and ``shard``, one partition per shard.

    The shard is derived from the hash, so a single shuffle colocates a text with its duplicates and its weight.
    """
    return (
        feature_counts.unionByName(
            copy_weights.select("lot", "weight"), allowMissingColumns=True
        )
        .withColumn("shard", F.pmod("lot", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard", "lot")
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("counts", "weight")
            )
        )
        .filter(F.isnotnull("counts"))
        .fillna(1, ["weight"])
    )


def _iter_feature_chunks(texts: pa.Table, num_slots: int) -> Iterator[_Features]:
    """Unpack and yield a table's features one chunk at a time."""
    total_weight = pc.sum(texts["weight"]).as_py()
    for batch in texts.to_batches():
        for chunk_slice in iter_chunk_slices(batch["counts"].field("entries"), 1 << 21):
            yield _Features.of(
                batch["counts"][chunk_slice],
                num_slots,
                batch["weight"][chunk_slice].to_numpy() / total_weight,
            )


def _minimize_risk(
    confirmed: pa.Table, unlabelled: pa.Table, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Minimize the nnPU risk with Adam, switching to gradient ascent on the non-toxic term while it is negative.

    Bucket weights are clamped at 0, so that padding a text with harmless words cannot offset its toxic ones.
    """
    tables = (confirmed, unlabelled)
    num_slots = len(weights) // 2
    bucket_slice = slice(2 * _WORD_BUCKETS)
    l1_penalty = _BUCKET_PENALTY * prior / np.sqrt(len(confirmed))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)

    def compute_mean_and_gradient(
        chunks: Iterable[_Features],
    ) -> tuple[float, np.ndarray]:
        total = sum(chunk.mean_score(weights) for chunk in chunks)
        return total[0], total[1:]

    for step in range(1, _STEPS + 1):
        if step % _STEPS_PER_SWEEP == 1:
            positive_grad, unlabelled_grad = (
                compute_mean_and_gradient(_iter_feature_chunks(table, num_slots))[1]
                for table in tables
            )
            is_active_weight = (weights > 0) | (
                2 * prior * positive_grad - unlabelled_grad > l1_penalty
            )
            is_active_slot = is_active_weight[:-1].reshape(-1, 2).any(axis=1) | (
                np.arange(num_slots) >= _WORD_BUCKETS
            )
            active_features = [
                [
                    chunk.only(is_active_slot)
                    for chunk in _iter_feature_chunks(table, num_slots)
                ]
                for table in tables
            ]
        (positive_mean, positive_grad), (unlabelled_mean, unlabelled_grad) = map(
            compute_mean_and_gradient, active_features
        )
        non_toxic_grad = unlabelled_grad - prior * positive_grad
        gradient = (
            non_toxic_grad - prior * positive_grad
            if unlabelled_mean >= prior * positive_mean
            else -non_toxic_grad
        )
        gradient[bucket_slice] += l1_penalty
        if num_slots > _WORD_BUCKETS:
            cue_weights = weights[bucket_slice.stop : -1].reshape(-1, 2)
            gradient[bucket_slice.stop : -1] += (
                _SHRINKAGE * (cue_weights - cue_weights.mean(axis=0)).ravel()
            )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights = weights - _LEARNING_RATE * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        )
        weights[bucket_slice] = np.maximum(weights[bucket_slice], 0)
    return weights


def _rank_cues(
    confirmed: DataFrame, unlabelled: DataFrame, prior: float
) -> list[str] | None:
    """Return the cues whose documents are more likely toxic than not, strongest first, or None if an input has no words."""

    def count_frequencies(texts: DataFrame, count_col: str) -> DataFrame:
        weighted_texts = texts.select(
            "text", (F.col("weight") / F.col("copies")).alias("weight")
        )
        return weighted_texts.mapInArrow(
            _count_document_frequencies, "word string, texts double"
        ).toDF("word", count_col)

    # Round to remove floating-point differences caused by summation order.
    sum_exprs = [F.round(F.sum(name), 6).alias(name) for name in ("toxic", "overall")]
    partial_counts = count_frequencies(confirmed, "toxic").unionByName(
        count_frequencies(unlabelled, "overall"), allowMissingColumns=True
    )
    word_frequencies = materialize(
        partial_counts.groupBy("word").agg(*sum_exprs), "word-frequencies"
    )
    toxic_total, overall_total = word_frequencies.agg(*sum_exprs).first()
    if not (toxic_total and overall_total):
        return None
    padded_word = F.concat("word", F.lit(" "))
    cue = F.explode(
        F.array_distinct(
            F.array(
                padded_word,
                *(F.left(padded_word, F.lit(length)) for length in _STEM_LENGTHS),
            )
        )
    )
    observed = F.col("toxic")
    expected = F.greatest("overall", F.lit(1)) * (toxic_total / overall_total)

    def select_significant_cues(frequencies: DataFrame) -> DataFrame:
        return (
            frequencies.groupBy("cue")
            .agg(*sum_exprs)
            .withColumn(
                "evidence", observed * F.log(observed / expected) - observed + expected
            )
            .filter(
                (prior * observed / expected > (1 + prior) / 2)
                & (F.col("evidence") >= _MIN_EVIDENCE)
            )
        )

    # Words absent from the confirmed texts can only weaken a cue, so prefiltering without them loses no
    # valid cues. The candidate set is bounded by the confirmed texts, regardless of corpus size.
    cue_frequencies = word_frequencies.select(cue.alias("cue"), "toxic", "overall")
    candidates = select_significant_cues(
        cue_frequencies.filter(observed.isNotNull())
    ).select("cue")
    selected_cues = (
        select_significant_cues(
            cue_frequencies.join(F.broadcast(candidates), "cue", "left_semi")
        )
        .select("cue", "evidence")
        .toArrow()
    )
    return selected_cues.sort_by([("evidence", "descending"), ("cue", "ascending")])[
        "cue"
    ].to_pylist()


def _assign_cue_slots(ranked_cues: list[str], max_cues: int) -> dict[str, int]:
    """Map each cue to a feature slot. Unused shared slots are not assigned an index."""
    hashed_slots = (
        max_cues + xxhash.xxh64_intdigest(cue.encode()) % _SHARED_SLOTS
        for cue in ranked_cues[max_cues:]
    )
    _, slot_indices = np.unique(
        [*range(min(len(ranked_cues), max_cues)), *hashed_slots], return_inverse=True
    )
    return dict(zip(ranked_cues, (_WORD_BUCKETS + slot_indices).tolist()))


def _index_word_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize the texts and return the vocabulary, plus the text index and vocabulary index of each token."""
    tokens = pc.ascii_split_whitespace(
        pa.array([normalize_letters(text) for text in texts.to_pylist()], pa.string())
    )
    encoded = tokens.flatten().dictionary_encode()
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        encoded.dictionary,
        pc.list_parent_indices(tokens).to_numpy()[is_word],
        encoded.indices.to_numpy()[is_word],
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, words.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(words),
    )


def _compute_minhash_bands(texts: pa.Array) -> pa.ListArray:
    """Return one hash per MinHash band for each text. All texts without words get the same hashes."""
    vocabulary, text_indices, word_indices = _index_word_occurrences(texts)
    hashes = _hash_words(vocabulary)[word_indices]
    text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[text_starts] = 0
    bigram_hashes = ((previous_hashes * _HASH_MULTIPLIER + hashes) >> 32).astype(
        np.uint32
    )
    bands = np.tile(np.arange(_BANDS, dtype=np.uint64), (len(texts), 1))
    for seed in range(_BANDS * _BAND_SIZE):
        min_hashes = np.minimum.reduceat(
            bigram_hashes * np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1),
            text_starts,
        )
        band_index = text_indices[text_starts], seed // _BAND_SIZE
        bands[band_index] = bands[band_index] * _HASH_MULTIPLIER + min_hashes
    return pa.ListArray.from_arrays(
        _BANDS * np.arange(len(texts) + 1), bands.view(np.int64).ravel()
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            vocabulary, text_indices, word_indices = _index_word_occurrences(
                batch["text"][chunk_slice]
            )
            pair_keys = np.sort(text_indices * len(vocabulary) + word_indices)
            text_indices, word_indices = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(vocabulary)
            )
            doc_frequencies = np.bincount(
                word_indices,
                batch["weight"][chunk_slice].to_numpy()[text_indices],
                len(vocabulary),
            )
            yield pa.record_batch(
                {"word": vocabulary, "texts": pa.array(doc_frequencies, pa.float64())}
            )


def _entry_dtype(num_slots: int) -> np.dtype:
    """Return a compact dtype for sparse entries, since there is one for nearly every distinct word of every text."""
    return np.dtype(
        [("slot", np.min_scalar_type(num_slots)), ("log_count", np.float16)]
    )


def _with_feature_counts(
    texts: DataFrame, cues: dict[str, int], num_slots: int
) -> DataFrame:
    """Replace ``text`` with feature ``counts``, deduplicating each batch by ``lot`` to reduce shuffle volume."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_indices = np.sort(
                np.unique(batch["lot"].to_numpy(), return_index=True)[1]
            )
            for chunk_slice in iter_chunk_slices(batch["text"]):
                deduplicated = batch.take(
                    first_indices[
                        (chunk_slice.start <= first_indices)
                        & (first_indices < chunk_slice.stop)
                    ]
                )
                if deduplicated.num_rows:
                    counts = pa.concat_arrays(
                        list(_iter_slot_counts(deduplicated["text"], cues, num_slots))
                    )
                    yield deduplicated.drop_columns("text").append_column(
                        "counts", counts
                    )

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        featurize_batches,
        f"{passthrough_ddl}, counts struct<words long, entries binary>",
    )


def _iter_slot_counts(
    texts: pa.Array, cues: dict[str, int], num_slots: int
) -> Iterator[pa.StructArray]:
    """Yield each text's word count (``words``) and packed ``entries`` for its cues and non-cue words, in chunks."""
    known_cues = pa.array(list(cues), pa.string())
    entry_dtype = _entry_dtype(num_slots)
    cue_slots = np.array([*cues.values(), -1], np.int32)
    for chunk in (texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts)):
        vocabulary, text_indices, word_indices = _index_word_occurrences(chunk)
        padded_words = pc.binary_join_element_wise(vocabulary, " ", "")
        prefixes = (
            pc.utf8_slice_codeunits(padded_words, 0, length) for length in _STEM_LENGTHS
        )
        forms = [
            padded_words,
            *(
                pc.if_else(pc.equal(stems, padded_words), "", stems)
                for stems in prefixes
            ),
        ]
        cue_indices = (
            pc.index_in(pa.concat_arrays(forms), known_cues)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(forms), len(vocabulary))
        )
        buckets = np.where(
            (cue_indices < 0).all(axis=0),
            (_hash_words(vocabulary) % _WORD_BUCKETS).astype(np.int32),
            -1,
        )
        token_slots = (
            word_slots[word_indices]
            for word_slots in (buckets, *cue_slots[cue_indices])
        )
        pair_keys = np.concatenate(
            [
                text_indices[slots >= 0] * num_slots + slots[slots >= 0]
                for slots in token_slots
            ]
        )
        unique_keys, counts = np.unique(pair_keys, return_counts=True)
        entries = np.empty(len(unique_keys), entry_dtype)
        entries["slot"], entries["log_count"] = unique_keys % num_slots, np.log1p(
            counts
        )
        offsets = entry_dtype.itemsize * np.searchsorted(
            unique_keys, num_slots * np.arange(len(chunk) + 1)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
        packed_entries = pa.Array.from_buffers(pa.binary(), len(chunk), buffers)
        yield pa.StructArray.from_arrays(
            [np.bincount(text_indices, minlength=len(chunk)), packed_entries],
            ["words", "entries"],
        )
