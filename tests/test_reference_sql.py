"""Every relational job against its DuckDB reference SQL, on small tables and on odd ones."""

import os

import pytest

from beatline.plans import beats, landing, quality, resampling, rhythm, sheet, signals
from beatline.streaming import ingest, merges
from compare import assert_same_rows, duck, spark_rows

CASES = {
    "list_recordings": (landing.list_recordings_job, landing.LIST_RECORDINGS_SQL),
    "pair_recordings": (landing.pair_recordings_job, landing.PAIR_RECORDINGS_SQL),
    "parse_signal_lines": (landing.parse_signal_lines_job, landing.PARSE_SIGNAL_LINES_SQL),
    "parse_annotation_lines": (landing.parse_annotation_lines_job, landing.PARSE_ANNOTATION_LINES_SQL),
    "map_classes": (landing.map_classes_job, landing.MAP_CLASSES_SQL),
    "symbol_inventory": (landing.symbol_inventory_job, landing.SYMBOL_INVENTORY_SQL),
    "annotation_counts": (landing.annotation_counts_job, landing.ANNOTATION_COUNTS_SQL),
    "quarantine_bad_lines": (landing.quarantine_bad_lines_job, landing.QUARANTINE_BAD_LINES_SQL),
    "lead_header_check": (landing.lead_header_check_job, landing.LEAD_HEADER_CHECK_SQL),
    "ingest_recordings": (landing.ingest_recordings_job, landing.INGEST_RECORDINGS_SQL),
    "filter_bounds": (beats.filter_bounds_job, beats.FILTER_BOUNDS_SQL),
    "usable_beats_per_class": (beats.usable_beats_per_class_job, beats.USABLE_BEATS_PER_CLASS_SQL),
    "class_mix_by_recording": (beats.class_mix_by_recording_job, beats.CLASS_MIX_BY_RECORDING_SQL),
    "class_mix_by_site": (beats.class_mix_by_site_job, beats.CLASS_MIX_BY_SITE_SQL),
    "segment_beats": (beats.segment_beats_job, beats.SEGMENT_BEATS_SQL),
    "holter_report": (rhythm.holter_report_job, rhythm.HOLTER_REPORT_SQL),
    "rhythm_episodes": (rhythm.rhythm_episodes_job, rhythm.RHYTHM_EPISODES_SQL),
    "sample_sequence_check": (quality.sample_sequence_check_job, quality.SAMPLE_SEQUENCE_CHECK_SQL),
    "late_chunk_report": (quality.late_chunk_report_job, quality.LATE_CHUNK_REPORT_SQL),
    "recording_quality_report": (quality.recording_quality_report_job, quality.RECORDING_QUALITY_REPORT_SQL),
    "site_quality_summary": (quality.site_quality_summary_job, quality.SITE_QUALITY_SUMMARY_SQL),
    "wavelet_levels": (signals.wavelet_levels_job, signals.WAVELET_LEVELS_SQL),
    "zscore_signals": (signals.zscore_signals_job, signals.ZSCORE_SIGNALS_SQL),
    "load_wide_beats": (sheet.load_wide_beats_job, sheet.LOAD_WIDE_BEATS_SQL),
    "select_class": (sheet.select_class_job, sheet.SELECT_CLASS_SQL),
    "round_features": (sheet.round_features_job, sheet.ROUND_FEATURES_SQL),
    "class_counts": (sheet.class_counts_job, sheet.CLASS_COUNTS_SQL),
    "class_distribution": (sheet.class_distribution_job, sheet.CLASS_DISTRIBUTION_SQL),
    "dataset_shape": (sheet.dataset_shape_job, sheet.DATASET_SHAPE_SQL),
    "beat_sheet_validation": (sheet.beat_sheet_validation_job, sheet.BEAT_SHEET_VALIDATION_SQL),
    "pair_distances": (resampling.pair_distances_job, resampling.PAIR_DISTANCES_SQL),
    "nearest_k": (resampling.nearest_k_job, resampling.NEAREST_K_SQL),
    "stream_ingest_samples": (ingest.stream_ingest_samples_job, ingest.STREAM_INGEST_SAMPLES_SQL),
    "stream_ingest_annotations": (ingest.stream_ingest_annotations_job, ingest.STREAM_INGEST_ANNOTATIONS_SQL),
    "stream_class_counts": (ingest.stream_class_counts_job, ingest.STREAM_CLASS_COUNTS_SQL),
    "merge_late_chunks": (merges.merge_late_chunks_job, merges.MERGE_LATE_CHUNKS_SQL),
    "upsert_recording_catalogue": (merges.upsert_recording_catalogue_job, merges.UPSERT_RECORDING_CATALOGUE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = spark_rows(job(spark, folder))
    expected = con.execute(sql).df()
    assert_same_rows(got, expected)
