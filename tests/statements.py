"""Map each query that can be expressed in SQL to its reference statement."""

from tallywick.plans import (
    archives,
    counts,
    extensions,
    lateness,
    outputs,
    streams,
    text,
    times,
    vocabulary,
    whole_jobs,
    windows,
)

REFERENCE_SQL = {
    whole_jobs.batch_word_count_job: whole_jobs.RAW_TOKEN_TOTALS_SQL,
    whole_jobs.stream_word_count_job: whole_jobs.OCCURRENCE_NUMBERS_SQL,
    whole_jobs.lines_to_text_job: whole_jobs.RENDERED_COUNTS_SQL,
    whole_jobs.lines_to_default_buckets_job: whole_jobs.COUNTS_BY_FLAT_HOUR_SQL,
    whole_jobs.second_window_buckets_job: whole_jobs.TOTALS_PER_SECOND_SQL,
    whole_jobs.files_to_text_job: whole_jobs.FILE_COUNTS_IN_ORDER_SQL,
    whole_jobs.clock_buckets_fanout_job: whole_jobs.COUNTS_IN_BOTH_SINKS_SQL,
    whole_jobs.event_hour_avro_job: whole_jobs.COUNTS_BY_EVENT_HOUR_SQL,
    whole_jobs.daily_window_fanout_job: whole_jobs.ON_TIME_COUNTS_IN_BOTH_SINKS_SQL,
    whole_jobs.stream_named_records_job: whole_jobs.NAMED_COUNTS_IN_ORDER_SQL,
    whole_jobs.closed_window_extremes_job: whole_jobs.ON_TIME_DAILY_MIN_MAX_SQL,
    counts.word_count: counts.WORD_TOTALS_SQL,
    counts.running_count: counts.RUNNING_TOTALS_SQL,
    counts.running_count_by_time: counts.RUNNING_TOTALS_BY_TIME_SQL,
    counts.merge_counts: counts.MERGED_RECORDS_SQL,
    counts.key_by: counts.COMPOSITE_KEY_TOTALS_SQL,
    counts.totals_upsert: counts.LOADED_TOTALS_SQL,
    text.source_text_file: text.FILE_LINES_SQL,
    text.source_line_stream: text.FILE_LINES_SQL,
    text.text_lower: text.LOWERED_LINES_SQL,
    text.text_split: text.LINE_PIECES_SQL,
    text.tokenize_raw: text.RAW_TOKENS_SQL,
    text.tokenize_words: text.WORD_TOKENS_SQL,
    text.filter_nonempty: text.PIECE_COUNTS_SQL,
    text.project_unit_count: text.UNIT_COUNTS_SQL,
    text.render_record: text.RENDERED_TALLIES_SQL,
    times.project_timed_record: times.TIMESTAMPED_WORDS_SQL,
    times.time_parse_iso: times.VALIDATED_TIMES_SQL,
    times.time_epoch_seconds: times.EPOCH_SECONDS_SQL,
    times.time_format_iso: times.ISO_TIMES_SQL,
    times.event_time_field: times.EVENT_TIMES_SQL,
    times.time_bucket_path: times.RECORDS_PER_PATH_SQL,
    outputs.sink_text: outputs.RENDERED_TOTALS_SQL,
    outputs.sink_text_ordered: outputs.RENDERED_TOTALS_IN_ORDER_SQL,
    outputs.sink_bucketed_default: outputs.TOTALS_BY_FLAT_HOUR_SQL,
    outputs.sink_bucketed_clock: outputs.TOTALS_BY_DAY_SQL,
    outputs.sink_named_parts: outputs.TOTALS_WITH_PART_NAME_SQL,
    outputs.sink_fanout: outputs.LINES_IN_BOTH_FORMATS_SQL,
    outputs.sink_bucketed_event_time: outputs.TIMESTAMPED_WORDS_BY_EVENT_HOUR_SQL,
    outputs.sink_csv: outputs.TALLIES_SQL,
    outputs.sink_custom: outputs.ENCODED_TALLIES_SQL,
    outputs.sink_tap: outputs.STREAM_METRICS_SQL,
    outputs.sink_avro: outputs.COMPLETE_EXPORTS_SQL,
    outputs.sink_avro_event_time: outputs.EXPORTS_BY_EVENT_HOUR_SQL,
    extensions.udtf_flat_map: extensions.WORDS_WITH_OFFSETS_SQL,
    extensions.udaf_window_apply: extensions.WINDOW_MESSAGES_SQL,
    extensions.udf_bucketer: extensions.FEED_WEEK_FOLDERS_SQL,
    extensions.udf_with_setup: extensions.WATCHED_WORD_HITS_SQL,
    windows.window_event_time: windows.ON_TIME_DAILY_TOTALS_SQL,
    windows.ingestion_time: windows.TOTALS_BY_INGESTION_HOUR_SQL,
    windows.window_offset: windows.SHIFTED_WINDOW_TOTALS_SQL,
    windows.window_sliding: windows.SLIDING_TOTALS_SQL,
    windows.window_all: windows.THROUGHPUT_PER_MINUTE_SQL,
    windows.window_min_max: windows.HOURLY_MIN_MAX_SQL,
    windows.window_reduce_fold: windows.HOURLY_BALANCES_SQL,
    windows.stream_hourly_upsert: windows.HOURLY_TOTALS_SQL,
    windows.stream_site_local_days: windows.LOCAL_DAY_TOTALS_SQL,
    lateness.watermark_bounded: lateness.WATERMARK_ADVANCES_SQL,
    lateness.late_data_drop: lateness.LATE_RECORDS_SQL,
    lateness.late_records_backfill: lateness.BACKFILLED_TOTALS_SQL,
    lateness.watermark_delay_sweep: lateness.DROPS_PER_SETTING_SQL,
    lateness.feed_disorder_profile: lateness.FEED_OUT_OF_ORDER_STATS_SQL,
    lateness.bucket_idle_spells: lateness.BUCKET_SESSIONS_SQL,
    streams.source_records: streams.RECORDS_SQL,
    streams.stream_running_count: streams.STREAM_TOTALS_SQL,
    streams.stream_expiring_running_count: streams.EXPIRING_TOTALS_SQL,
    streams.stream_resume_from_history: streams.RESUMED_TOTALS_SQL,
    streams.stream_dedup_word_count: streams.DISTINCT_MESSAGE_TOTALS_SQL,
    streams.stream_top_words: streams.LEADERBOARD_SQL,
    streams.stream_new_words: streams.FIRST_APPEARANCES_SQL,
    streams.stream_threshold_alerts: streams.ALERTS_SQL,
    streams.stream_feed_sessions: streams.FEED_SESSIONS_SQL,
    archives.repair_mislabelled_avro: archives.REPAIRED_RECORDS_SQL,
    archives.load_text_archive: archives.LOADED_LINES_SQL,
    archives.recover_totals: archives.RECOVERED_TOTALS_SQL,
    archives.reconcile_fanout_sinks: archives.SINK_DIFFERENCES_SQL,
    archives.hourly_counts_from_archive: archives.HOURLY_INCREMENTS_SQL,
    archives.running_count_gaps: archives.MISSING_COUNTS_SQL,
    archives.mend_fanout_sinks: archives.MISSING_LINES_SQL,
    archives.bucket_manifest: archives.FOLDER_MANIFEST_SQL,
    vocabulary.time_rollup_counts: vocabulary.TOTALS_PER_PERIOD_SQL,
    vocabulary.top_words_per_hour: vocabulary.HOURLY_TOP_WORDS_SQL,
    vocabulary.trending_words: vocabulary.TRENDING_WORDS_SQL,
    vocabulary.vocabulary_growth: vocabulary.VOCABULARY_BY_HOUR_SQL,
    vocabulary.word_rank_coverage: vocabulary.RANKED_VOCABULARY_SQL,
    vocabulary.word_file_index: vocabulary.FILE_INDEX_SQL,
    vocabulary.word_pair_counts: vocabulary.BIGRAM_SHARES_SQL,
    vocabulary.phrase_groups: vocabulary.PHRASE_GROUPS_SQL,
}
