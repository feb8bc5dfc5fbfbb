"""One job per query: each reads the tables it needs from a folder and returns a DataFrame.

Every job takes ``(spark, base)`` where ``base`` is a folder holding ``{table}.parquet``
files, and runs over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.ordered import ORDERS
from ..operators import actions as A
from ..operators import comments as C
from ..operators import encode as En
from ..operators import episodes as E
from ..operators import orders as O
from ..operators import scopes as Sc
from ..operators import sequences as Sq
from ..operators.drift import split_drift, user_features
from ..operators.order_history import order_training_rows as training_rows
from ..operators.order_windows import actions_around_premium_orders as actions_around_orders
from ..operators.review_terms import review_terms as terms_of_reviews
from ..session import scratch_path
from ..sources import manifest as M
from ..sources import profiles as P
from ..sources.tables import read_table, table_path
from ..streaming.action_profile import profile_of_arrivals


def _ev(spark, base):
    return read_table(spark, base, "app_actions")


def _od(spark, base):
    return read_table(spark, base, "trip_orders")


def _cm(spark, base):
    return read_table(spark, base, "order_reviews")


# --- action aggregates -------------------------------------------------------------
def type_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.type_counts(_ev(spark, base))


def type_stats(spark: SparkSession, base: str) -> DataFrame:
    return A.type_stats(_ev(spark, base))


def funnel_ratios(spark: SparkSession, base: str) -> DataFrame:
    return A.funnel_ratios(_ev(spark, base))


def lookback_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.lookback_counts(_ev(spark, base))


def type_recency(spark: SparkSession, base: str) -> DataFrame:
    return A.type_recency(_ev(spark, base))


def type_shares(spark: SparkSession, base: str) -> DataFrame:
    return A.type_shares(_ev(spark, base))


def type_span(spark: SparkSession, base: str) -> DataFrame:
    return A.type_span(_ev(spark, base))


def last_time_by_type(spark: SparkSession, base: str) -> DataFrame:
    return A.last_time_by_type(_ev(spark, base))


def first_time_by_type(spark: SparkSession, base: str) -> DataFrame:
    return A.first_time_by_type(_ev(spark, base))


def time_to_end(spark: SparkSession, base: str) -> DataFrame:
    return A.time_to_end(_ev(spark, base))


def steps_since_type(spark: SparkSession, base: str) -> DataFrame:
    return A.steps_since_type(_ev(spark, base))


def order_action_ratios(spark: SparkSession, base: str) -> DataFrame:
    return A.order_action_ratios(_ev(spark, base), _od(spark, base))


def latest_values(spark: SparkSession, base: str) -> DataFrame:
    return A.latest_values(_ev(spark, base), _od(spark, base))


# --- orders and comments --------------------------------------------------------------
def order_type_flags(spark: SparkSession, base: str) -> DataFrame:
    return O.order_type_flags(_od(spark, base))


def order_mix(spark: SparkSession, base: str) -> DataFrame:
    return O.order_mix(_od(spark, base))


def destination_counts(spark: SparkSession, base: str) -> DataFrame:
    return O.destination_counts(_od(spark, base))


def premium_destination_ratios(spark: SparkSession, base: str) -> DataFrame:
    return O.premium_destination_ratios(_od(spark, base))


def destination_histogram(spark: SparkSession, base: str) -> DataFrame:
    return O.destination_histogram(_od(spark, base))


def order_interval_profile(spark: SparkSession, base: str) -> DataFrame:
    return O.order_interval_profile(_od(spark, base))


def last_n_orders(spark: SparkSession, base: str) -> DataFrame:
    return O.last_n_orders(_od(spark, base))


def rating_stats(spark: SparkSession, base: str) -> DataFrame:
    return C.rating_stats(_cm(spark, base))


def comment_value(spark: SparkSession, base: str) -> DataFrame:
    return C.comment_value(_cm(spark, base))


def tag_stats(spark: SparkSession, base: str) -> DataFrame:
    return C.tag_stats(_cm(spark, base))


def order_lookback_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per user and order type, the orders within 1 to 90 days of the latest order."""
    return A.lookback_counts(_od(spark, base), spec=ORDERS).withColumnRenamed("actions", "orders")


def actions_around_premium_orders(spark: SparkSession, base: str) -> DataFrame:
    """What users did in the app within an hour, a day and a week of each premium order."""
    return actions_around_orders(_ev(spark, base), _od(spark, base))


def order_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """For every order, what was known about its user just before it: rows for predicting the order's type."""
    return training_rows(_ev(spark, base), _od(spark, base), _cm(spark, base))


def review_terms(spark: SparkSession, base: str) -> DataFrame:
    """Rating and premium share behind every tag and keyword; reviews with broken keywords go to a side table."""
    terms, quarantine = terms_of_reviews(_cm(spark, base), _od(spark, base))
    quarantine.write.parquet(scratch_path(spark, "reviews-without-keyword-list"))
    return terms


def train_test_drift(spark: SparkSession, base: str) -> DataFrame:
    """Whether train and test users differ in profile or behaviour, before a purchase model is trusted."""
    names = ("user_spine", "user_profiles", "app_actions", "trip_orders", "order_reviews")
    return split_drift(user_features(*[read_table(spark, base, name) for name in names]))


def incremental_action_profile(spark: SparkSession, base: str) -> DataFrame:
    """Action counts and latest times per user and type, kept up to date as action files arrive."""
    source = table_path(base, "app_actions") + "*"  # a stream reads a single file only by a glob
    return profile_of_arrivals(spark, source, scratch_path(spark, "action_profile"))


# --- scopes -------------------------------------------------------------------------
def events_after_last_order(spark: SparkSession, base: str) -> DataFrame:
    return Sc.events_after_last_order(_ev(spark, base), _od(spark, base))


def events_since_premium(spark: SparkSession, base: str) -> DataFrame:
    return Sc.events_since_premium(_ev(spark, base), _od(spark, base))


def last_session(spark: SparkSession, base: str) -> DataFrame:
    return Sc.last_session(_ev(spark, base))


def recent_business_days(spark: SparkSession, base: str) -> DataFrame:
    return Sc.recent_business_days(_ev(spark, base))


def funnel_events_last_30_days(spark: SparkSession, base: str) -> DataFrame:
    return Sc.funnel_events_last_30_days(_ev(spark, base))


# --- sequences and episodes -----------------------------------------------------------
def gap_stats(spark: SparkSession, base: str) -> DataFrame:
    return Sq.gap_stats(_ev(spark, base))


def last_n_events(spark: SparkSession, base: str) -> DataFrame:
    return Sq.last_n_events(_ev(spark, base))


def last_n_prefix_stats(spark: SparkSession, base: str) -> DataFrame:
    return Sq.last_n_prefix_stats(_ev(spark, base))


def last_n_type_shares(spark: SparkSession, base: str) -> DataFrame:
    return Sq.last_n_type_shares(_ev(spark, base))


def type_last_n_lags(spark: SparkSession, base: str) -> DataFrame:
    return Sq.type_last_n_lags(_ev(spark, base))


def type_last_n_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    return Sq.type_last_n_lag_stats(_ev(spark, base))


def action_gap_profile(spark: SparkSession, base: str) -> DataFrame:
    return Sq.action_gap_profile(_ev(spark, base))


def boundary_types(spark: SparkSession, base: str) -> DataFrame:
    return Sq.boundary_types(_ev(spark, base))


def gap_stats_since_type(spark: SparkSession, base: str) -> DataFrame:
    return Sq.gap_stats_since_type(_ev(spark, base))


def last_n_oldest_first(spark: SparkSession, base: str) -> DataFrame:
    return Sq.last_n_oldest_first(_ev(spark, base))


def episodes(spark: SparkSession, base: str) -> DataFrame:
    return E.episodes(_ev(spark, base))


def episode_durations(spark: SparkSession, base: str) -> DataFrame:
    return E.episode_durations(_ev(spark, base))


def episode_gap_stats(spark: SparkSession, base: str) -> DataFrame:
    return E.episode_gap_stats(_ev(spark, base))


def episode_summary(spark: SparkSession, base: str) -> DataFrame:
    return E.episode_summary(_ev(spark, base))


# --- profiles and manifests ------------------------------------------------------------
def ingest_user_profiles(spark: SparkSession, base: str) -> DataFrame:
    return P.ingest_user_profiles(spark, base, scratch_path(spark, "user_profiles"))


def label_encode_profile(spark: SparkSession, base: str) -> DataFrame:
    return En.label_encode(read_table(spark, base, "user_profiles"))


def one_hot_profile(spark: SparkSession, base: str) -> DataFrame:
    return En.one_hot_long(read_table(spark, base, "user_profiles"))


def parse_face_manifest(spark: SparkSession, base: str) -> DataFrame:
    return M.parse_manifest(read_table(spark, base, "face_manifest"), scratch_path(spark, "face_manifest_rejects"))


def _labelled_faces(spark, base):
    """The valid lines of the face list with their images; lines without an image are written to a side table."""
    from ..models import faces
    labels, _ = M.split_manifest(read_table(spark, base, "face_manifest"))
    found, missing = faces.labelled_images(labels, read_table(spark, base, "face_images"))
    missing.write.parquet(scratch_path(spark, "faces-without-image"))
    return found


def face_network_input(spark: SparkSession, base: str) -> DataFrame:
    """Every labelled face as the emotion network's input, with its label vector."""
    from ..models import faces
    return faces.network_input(_labelled_faces(spark, base))


def emotion_classifier_training(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, precision, recall and F1 on held-out faces of an emotion classifier trained on the others."""
    from ..models import faces
    return faces.train_classifier(_labelled_faces(spark, base))[1]


def last_session_profile(spark: SparkSession, base: str) -> DataFrame:
    """For each user of the spine: how quickly they acted in their latest session and how much
    of it was in the booking funnel (gap statistics and type shares of the last session)."""
    from pyspark.sql import functions as F
    spine = read_table(spark, base, "user_spine")
    sess = Sc.last_session(_ev(spark, base))
    gaps = Sq.gap_stats(sess)
    shares = A.type_shares(sess).groupBy("userid").pivot("actionType", list(range(1, 10))).agg(
        F.first("person_pct"))
    shares = shares.select("userid", *[F.col(str(t)).alias(f"last_session_type_{t}_share") for t in range(1, 10)])
    return spine.join(gaps, "userid", "left").join(shares, "userid", "left")


# --- pose dataset preparation and evaluation ---------------------------------------------
def _ann(spark, base):
    return read_table(spark, base, "person_annotations")


def _img(spark, base):
    return read_table(spark, base, "pose_images")


def validation_holdout(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import selection
    return selection.validation_holdout(_img(spark, base))


def person_geometry(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import geometry
    return geometry.person_geometry(_ann(spark, base))


def select_main_persons(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import selection
    return selection.select_main_persons(_ann(spark, base))


def pose_sample_index(spark: SparkSession, base: str) -> DataFrame:
    """Sample index, stored partitioned by split and read back."""
    from ..keypoints import selection
    path = scratch_path(spark, "pose_samples")
    selection.write_samples(selection.sample_index(_ann(spark, base), _img(spark, base)), path)
    return spark.read.parquet(path).select("ann_id", "image_id", "others", "split", "key")


def pose_image_samples(spark: SparkSession, base: str) -> DataFrame:
    """One training sample per image, stored partitioned by split and read back."""
    from ..keypoints import selection
    path = scratch_path(spark, "pose_image_samples")
    selection.write_samples(selection.image_samples(_ann(spark, base), _img(spark, base)), path)
    return spark.read.parquet(path).select("image_id", "ann_id", "others", "split", "key")


def remap_skeleton(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import geometry
    return geometry.remap_skeleton(_ann(spark, base))


def merge_masks(spark: SparkSession, base: str) -> DataFrame:
    """Usable-area masks; images with two crowd regions are written to a rejects table."""
    from ..keypoints import masks
    good, rejects = masks.merge_masks(read_table(spark, base, "mask_cells"))
    rejects.write.mode("overwrite").parquet(scratch_path(spark, "mask_rejects"))
    return good


def augmentation_plan(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import selection
    samples = selection.sample_index(_ann(spark, base), _img(spark, base))
    return selection.augmentation_plan(samples, epoch=0, seed=42)


def transform_keypoints(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import geometry
    return geometry.transform_keypoints(_ann(spark, base))


def joint_heatmaps(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import targets
    return targets.joint_heatmaps(_ann(spark, base), _img(spark, base))


def limb_fields(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import targets
    return targets.limb_fields(_ann(spark, base), _img(spark, base))


def training_targets(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import masks, targets
    ann, img = _ann(spark, base), _img(spark, base)
    good, _ = masks.merge_masks(read_table(spark, base, "mask_cells"))
    return targets.training_targets(targets.joint_heatmaps(ann, img), targets.limb_fields(ann, img), good,
                                    grid=targets.grid_size(img))


def scale_pyramid(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import geometry
    return geometry.scale_pyramid(_img(spark, base))


def fuse_scales(spark: SparkSession, base: str) -> DataFrame:
    """A model's maps averaged over the input scales of each image, ready for peak finding."""
    from ..keypoints import fusion
    return fusion.fuse_scales(read_table(spark, base, "scaled_maps"), _img(spark, base))


def masked_loss(spark: SparkSession, base: str) -> DataFrame:
    """Masked squared error of a model's maps against the training targets."""
    from ..keypoints import stored_maps
    return stored_maps.masked_loss(read_table(spark, base, "predicted_maps"), read_table(spark, base, "stored_tensors"))


def compare_tensors(spark: SparkSession, base: str) -> DataFrame:
    """Comparison of two builds of the training samples, written as a tab-separated table and read back."""
    from ..keypoints import stored_maps
    from ..sources.reports import write_report
    found, path = stored_maps.compare_tensors(read_table(spark, base, "stored_tensors")), scratch_path(spark, "comparison")
    write_report(found, path, sep="\t")
    return spark.read.schema(found.schema).option("header", True).option("sep", "\t").csv(path)


def smooth_maps(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import maps
    return maps.smooth_maps(read_table(spark, base, "score_maps"), _img(spark, base))


def find_peaks(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import maps
    return maps.find_peaks(read_table(spark, base, "score_maps"), _img(spark, base))


def find_strict_peaks(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import maps
    return maps.find_strict_peaks(read_table(spark, base, "score_maps"), _img(spark, base))


def keypoint_similarity(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import evaluation
    return evaluation.keypoint_similarity(read_table(spark, base, "keypoint_detections"), _ann(spark, base))


def keypoint_ap(spark: SparkSession, base: str) -> DataFrame:
    """AP / AR of the model's detections on the images it was run on (the validation source)."""
    from pyspark.sql import functions as F

    from ..keypoints import evaluation
    evaluated = _img(spark, base).filter(F.col("source") == "val").select("image_id")
    truth = _ann(spark, base).join(evaluated, "image_id", "left_semi")
    return evaluation.keypoint_ap(read_table(spark, base, "keypoint_detections"), truth)


def _stored_sample_records(spark, base):
    """Sample records written partitioned by split under the checkpoint folder and read back."""
    from ..keypoints import selection, training_set
    recs = training_set.sample_records(_ann(spark, base), _img(spark, base), read_table(spark, base, "mask_cells"))
    path = scratch_path(spark, "pose_training_samples")
    selection.write_samples(recs, path)
    return spark.read.parquet(path)


def pose_training_samples(spark: SparkSession, base: str) -> DataFrame:
    """Stored training sample records: one per main person, keyed by split and number."""
    return _stored_sample_records(spark, base)


def pose_training_targets(spark: SparkSession, base: str) -> DataFrame:
    """Two epochs of augmented, masked 57-channel targets of the stored training samples,
    in shuffled batches of 10."""
    from ..keypoints import training_set
    return training_set.batched_targets(_stored_sample_records(spark, base), epochs=2, batch_size=10, seed=42)


def warp_images(spark: SparkSession, base: str) -> DataFrame:
    """Image and mask of every stored sample in the 368-pixel frame, training samples augmented."""
    from ..keypoints import warping
    return warping.warp_images(_stored_sample_records(spark, base), read_table(spark, base, "image_pixels"))


def epoch_batches(spark: SparkSession, base: str) -> DataFrame:
    """Two epochs of seeded batches of 10 training images."""
    from pyspark.sql import functions as F

    from ..keypoints import selection
    train = _img(spark, base).filter(F.col("source") == "train").select("image_id")
    return selection.epoch_batches(train, batch_size=10, epochs=2, seed=42)


# --- feature matrices ----------------------------------------------------------------------
def _tables(spark, base):
    from ..sources.tables import BEHAVIOUR_TABLES, read_tables
    return read_tables(spark, base, BEHAVIOUR_TABLES)


def behaviour_block(spark: SparkSession, base: str) -> DataFrame:
    from . import blocks
    return blocks.behaviour_block(_ev(spark, base), derived=False)


def sequence_block(spark: SparkSession, base: str) -> DataFrame:
    from . import blocks
    return blocks.sequence_block(_ev(spark, base), derived=False)


def full_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    from . import matrices
    return matrices.full_matrix(_tables(spark, base))


def feature_cross(spark: SparkSession, base: str) -> DataFrame:
    from . import matrices
    return matrices.crossed_columns(_tables(spark, base))


def basic_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    from . import matrices
    return matrices.basic_matrix(_tables(spark, base))


def compact_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    from . import matrices
    return matrices.compact_matrix(_tables(spark, base))


def anchored_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    from . import matrices
    return matrices.anchored_matrix(_tables(spark, base))


def extended_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    from . import matrices
    return matrices.extended_matrix(_tables(spark, base))


# --- models --------------------------------------------------------------------------------
def premium_purchase_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Premium-purchase probability of every test user (reports written beside it)."""
    from . import scoring
    return scoring.run_scoring(spark, base, scratch_path(spark, "scoring")).predictions


def premium_purchase_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Who buys a premium order in the last 90 days, by a model of the time before; its AUC is written to a report."""
    from .backtest import backtest
    found = backtest(*[read_table(spark, base, name) for name in ("user_profiles", "app_actions", "trip_orders", "order_reviews")])
    spark.createDataFrame([(found.cutoff, found.auc)], "cutoff long, auc double").write.parquet(scratch_path(spark, "backtest-auc"))
    return found.scores


def cross_validate_rounds(spark: SparkSession, base: str) -> DataFrame:
    from ..models import boosting
    from . import scoring
    data, names = scoring.prepared_matrix(spark, base)
    table, _ = boosting.cross_validate_rounds(scoring.labelled_train(data), names)
    return table


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    from . import scoring
    return scoring.run_scoring(spark, base, scratch_path(spark, "scoring")).importance


def premium_history_auc(spark: SparkSession, base: str) -> DataFrame:
    from . import scoring
    return scoring.premium_share_auc(spark, read_table(spark, base, "user_spine"), _od(spark, base))


def precision_recall_f1(spark: SparkSession, base: str) -> DataFrame:
    """How well a history of mostly premium orders predicts a premium purchase."""
    from . import scoring
    return scoring.premium_share_hits(read_table(spark, base, "user_spine"), _od(spark, base))


def _emb(spark, base):
    from ..models import linear
    return linear.embedding_rows(read_table(spark, base, "embeddings"))


def linear_fit_embeddings(spark: SparkSession, base: str) -> DataFrame:
    from ..models import linear
    return linear.fit_linear(_emb(spark, base))


def _holdout(rows):
    from pyspark.sql import functions as F
    fold = F.pmod(F.xxhash64(F.lit(11), F.col("vec_id")), F.lit(5))
    return rows.filter(fold != 0), rows.filter(fold == 0)


def softmax_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy and cross-entropy of multinomial logistic regression."""
    from ..models import linear, metrics
    train, test = _holdout(_emb(spark, base))
    scored = linear.fit_softmax(train).transform(test)
    return metrics.accuracy_and_cross_entropy(scored)


def dense_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy of a 64-32-10 dense network."""
    from ..models import linear, metrics
    train, test = _holdout(_emb(spark, base))
    return metrics.accuracy(linear.fit_dense(train, [64, 32, 10]).transform(test))


def batch_predict(spark: SparkSession, base: str) -> DataFrame:
    """The least-squares embedding model applied to every embedding row in Arrow batches."""
    from ..models import linear
    emb = read_table(spark, base, "embeddings")
    coef = [r["value"] for r in linear.fit_linear(_emb(spark, base)).orderBy("term").collect()]

    def make_model():
        import numpy as np
        w, b = np.array(coef[:-1]), coef[-1]
        return lambda x: x @ w + b
    ok = emb.filter("embedding IS NOT NULL AND size(embedding) = 64")
    return linear.batch_predict(ok, make_model, "embedding", dim=64).select("vec_id", "prediction")


# --- map decoding ---------------------------------------------------------------------------
def _decode_inputs(spark, base, sm=None):
    """Validation images, their maps (the stored ones, or ``sm``), and joint candidates. On the 8-pixel grid a sigma-3
    smoothing spreads a joint over a 50-pixel radius, so the decoder takes the unsmoothed
    strict peaks, numbered per image by (part, y, x). They are few, and several steps read them, so they are stored."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ..keypoints import maps
    img = _img(spark, base)
    sm = read_table(spark, base, "score_maps") if sm is None else sm
    peaks = maps.find_strict_peaks(sm, img)
    w = Window.partitionBy("image_id").orderBy("part", "y", "x")
    path = scratch_path(spark, "peaks")
    peaks.withColumn("peak_id", (F.row_number().over(w) - 1).cast("int")).write.parquet(path)
    peaks = spark.read.parquet(path)
    return img.filter(F.col("source") == "val"), sm, peaks


def score_limbs(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import decode
    img, sm, peaks = _decode_inputs(spark, base)
    return decode.score_limbs(peaks, sm, img)


def match_limbs(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import decode
    img, sm, peaks = _decode_inputs(spark, base)
    return decode.match_limbs(decode.score_limbs(peaks, sm, img), peaks)


def assemble_people(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import decode
    img, sm, peaks = _decode_inputs(spark, base)
    return decode.assemble_people(decode.match_limbs(decode.score_limbs(peaks, sm, img), peaks), peaks)


def export_keypoints14(spark: SparkSession, base: str) -> DataFrame:
    from ..keypoints import decode
    img, sm, peaks = _decode_inputs(spark, base)
    people = decode.assemble_people(decode.match_limbs(decode.score_limbs(peaks, sm, img), peaks), peaks)
    return decode.export_keypoints14(people, peaks, img)


def keypoint_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Model maps of the validation images, averaged over four input scales, decoded to people, exported in the 17-point
    format, and scored against the annotations: the AP / AR summary rows."""
    from ..keypoints import decode, evaluation
    fused = scratch_path(spark, "fused_maps")
    fuse_scales(spark, base).write.parquet(fused)
    img, sm, peaks = _decode_inputs(spark, base, spark.read.parquet(fused))
    people = decode.assemble_people(decode.match_limbs(decode.score_limbs(peaks, sm, img), peaks), peaks)
    # The AP summary reads the detections once per area range and threshold pass; storing
    # them once keeps the decode from being recomputed for every read.
    path = scratch_path(spark, "decoded_keypoints")
    decode.export_keypoints17(people, peaks).write.mode("overwrite").parquet(path)
    dets = spark.read.parquet(path)
    truth = _ann(spark, base).join(img.select("image_id"), "image_id", "left_semi")
    return evaluation.keypoint_ap(dets, truth)
