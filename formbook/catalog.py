"""Registry of the jobs available from the CLI, grouped by topic."""

from formbook.plans.betting import backtests, board_prices, market, payout_reports
from formbook.plans.crawl import archive, planning, request_runs
from formbook.plans.exports import recovery, writing
from formbook.plans.extraction import (
    card_contents,
    dataset_runs,
    page_contents,
    raw_pages,
    summaries,
)
from formbook.plans.form import card_form, connections, horses, measures, rivals
from formbook.plans.inspection import card_steps, fetch_steps, page_steps, saved_steps
from formbook.plans.loads import (
    backfill,
    catch_up,
    change_feed,
    consolidation,
    full_load,
    merges,
    saving_run,
)
from formbook.plans.models import (
    anomalies,
    charsets,
    forecasts,
    race_time,
    running_styles,
    walk_forward,
)
from formbook.plans.quality import (
    amendments,
    coverage,
    cross_checks,
    identities,
    name_history,
    page_audits,
    validation,
)
from formbook.plans.ratings import effects, elo, strengths
from formbook.plans.repair import columns, labels, payouts
from formbook.plans.sketches import estimates
from formbook.streaming import crawl_monitor, named_log, page_ingest, saved_rows, visits

JOBS_BY_TOPIC = {
    "extraction": (
        dataset_runs.named_results,
        dataset_runs.race_results,
        dataset_runs.race_payouts,
        dataset_runs.race_cards,
        card_contents.card_labelled_cells,
        card_contents.card_past_runs,
        page_contents.selected_elements,
        page_contents.html_table_cells,
        page_contents.entity_links,
        raw_pages.decode_pages,
        raw_pages.results_from_raw_bytes,
        raw_pages.payouts_from_raw_bytes,
        raw_pages.cards_from_raw_bytes,
        raw_pages.named_from_raw_bytes,
        summaries.race_summaries,
    ),
    "repair": (
        columns.moved_column_recovery,
        payouts.payout_pair_recovery,
        payouts.payout_token_alignment,
        labels.card_label_recovery,
    ),
    "crawl": (
        archive.archive_compaction,
        archive.archive_division,
        archive.page_outcomes,
        planning.race_manifest,
        planning.refetch_list,
        request_runs.run_crawl_requests,
        request_runs.named_results_append,
    ),
    "exports": (
        recovery.results_csv_import,
        recovery.payouts_csv_recovery,
        recovery.cards_csv_recovery,
        recovery.named_csv_compaction,
        writing.results_csv_export,
        writing.payouts_csv_export,
        writing.cards_csv_export,
        writing.month_end_snapshots,
        writing.payout_snapshots,
    ),
    "loads": (
        backfill.results_backfill,
        backfill.results_backfill_resume,
        saving_run.datasets_save,
        saving_run.datasets_save_and_resume,
        catch_up.datasets_update,
        catch_up.datasets_catch_up,
        change_feed.dataset_change_feed,
        consolidation.results_from_all_sources,
        full_load.archive_full_load,
        merges.results_merge,
        merges.results_upsert,
        merges.results_refresh_from_pages,
    ),
    "streaming": (
        page_ingest.stream_named_ingest,
        page_ingest.stream_results_ingest,
        page_ingest.stream_payouts_ingest,
        page_ingest.stream_cards_ingest,
        crawl_monitor.stream_meeting_progress,
        crawl_monitor.stream_fetch_health,
        crawl_monitor.stream_fetch_log,
        named_log.stream_named_append,
        saved_rows.stream_card_result_match,
        saved_rows.stream_jockey_standings,
        visits.stream_fetch_sessions,
    ),
    "quality": (
        amendments.result_page_amendments,
        coverage.daily_race_counts,
        coverage.held_meetings,
        cross_checks.payout_result_audit,
        cross_checks.past_run_linkage,
        identities.named_runner_ids,
        identities.horse_identity_repair,
        name_history.name_history,
        page_audits.layout_drift,
        page_audits.named_vs_id_results,
        validation.numeric_coercion_losses,
        validation.results_validation,
        validation.payouts_validation,
    ),
    "inspection": (
        fetch_steps.requested_days,
        fetch_steps.archived_captures,
        fetch_steps.status_counts,
        fetch_steps.requested_pages,
        fetch_steps.current_page_digests,
        card_steps.card_field_sizes,
        card_steps.card_labels,
        card_steps.card_entrants,
        card_steps.card_column_order,
        page_steps.table_shapes,
        page_steps.race_names,
        page_steps.printed_payouts,
        page_steps.printed_results,
        page_steps.meeting_decisions,
        saved_steps.saved_row_totals,
        saved_steps.typed_payouts,
        saved_steps.wide_cards,
        saved_steps.export_positions,
    ),
    "form": (
        card_form.horse_history_from_cards,
        card_form.speed_figures,
        card_form.card_outcomes,
        connections.trainer_rolling_form,
        connections.jockey_season_leaders,
        connections.jockey_trainer_pairs,
        horses.horse_careers,
        horses.horse_form_before_race,
        measures.runner_measures,
        measures.lengths_behind_winner,
        rivals.head_to_head,
        rivals.form_groups,
        rivals.form_line_distance,
    ),
    "betting": (
        backtests.flat_bet_returns,
        backtests.bet_return_intervals,
        backtests.box_bet_backtest,
        backtests.favourite_drawdown,
        board_prices.board_price_returns,
        market.draw_bias,
        market.odds_calibration,
        market.odds_movement,
        payout_reports.top_payouts,
        payout_reports.payout_rollup,
    ),
    "ratings": (
        effects.horse_jockey_effects,
        elo.horse_elo_ratings,
        strengths.horse_strengths,
    ),
    "sketches": (
        estimates.approx_active_horses,
        estimates.approx_payout_quantiles,
        estimates.approx_busiest_urls,
    ),
    "models": (
        anomalies.payout_anomalies,
        charsets.charset_guess_model,
        forecasts.win_probability_model,
        forecasts.finish_order_model,
        race_time.race_time_model,
        running_styles.running_style_clusters,
        walk_forward.value_bet_walk_forward,
        walk_forward.multi_bet_staking_backtest,
    ),
}
JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
