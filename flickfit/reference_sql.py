"""Index of the reference SQL statements, by job name.

Each statement is DuckDB SQL over the stored tables registered as views
under their own names, and states what the job of the same name returns.
The statements live beside the jobs; this module only gathers them.
"""

from __future__ import annotations

from flickfit.plans import dataset, delivery, exploration, models, monitoring, quality, service, validation
from flickfit.streaming import jobs as streaming


def statements() -> dict[str, str]:
    return {
        "similar_movies": service.SIMILAR_MOVIES_SQL,
        "error_by_segment": monitoring.ERROR_BY_SEGMENT_SQL,
        "monitor_deliveries": monitoring.MONITOR_DELIVERIES_SQL,
        "recommendation_quality": monitoring.RECOMMENDATION_QUALITY_SQL,
        "global_mean": models.GLOBAL_MEAN_SQL,
        "movie_effects": models.MOVIE_EFFECTS_SQL,
        "user_effects": models.USER_EFFECTS_SQL,
        "reg_movie_effects": models.REG_MOVIE_EFFECTS_SQL,
        "reg_user_effects": models.REG_USER_EFFECTS_SQL,
        "full_movie_effects": models.FULL_MOVIE_EFFECTS_SQL,
        "full_user_effects": models.FULL_USER_EFFECTS_SQL,
        "year_effects": models.YEAR_EFFECTS_SQL,
        "genre_effects": models.GENRE_EFFECTS_SQL,
        "movie_activity_histogram": exploration.MOVIE_ACTIVITY_HISTOGRAM_SQL,
        "user_activity_histogram": exploration.USER_ACTIVITY_HISTOGRAM_SQL,
        "movie_effect_histogram": exploration.MOVIE_EFFECT_HISTOGRAM_SQL,
        "user_effect_histogram": exploration.USER_EFFECT_HISTOGRAM_SQL,
        "genre_year_counts": exploration.GENRE_YEAR_COUNTS_SQL,
        "genre_levels": exploration.GENRE_LEVELS_SQL,
        "genre_year_dense": exploration.GENRE_YEAR_DENSE_SQL,
        "genre_year_dense_observed": exploration.GENRE_YEAR_DENSE_OBSERVED_SQL,
        "genre_trend_all": exploration.GENRE_TREND_ALL_SQL,
        "genre_trend_selected": exploration.GENRE_TREND_SELECTED_SQL,
        "rating_by_year": exploration.RATING_BY_YEAR_SQL,
        "genre_rating_stats": exploration.GENRE_RATING_STATS_SQL,
        "parse_ratings": delivery.PARSE_RATINGS_SQL,
        "parse_movies": delivery.PARSE_MOVIES_SQL,
        "ingest_rating_delivery": delivery.INGEST_RATING_DELIVERY_SQL,
        "rejected_rating_lines": delivery.REJECTED_RATING_LINES_SQL,
        "ingest_catalog_delivery": delivery.INGEST_CATALOG_DELIVERY_SQL,
        "latest_ratings": quality.LATEST_RATINGS_SQL,
        "upsert_ratings": delivery.UPSERT_RATINGS_SQL,
        "rating_quality_report": quality.RATING_QUALITY_REPORT_SQL,
        "orphan_ratings": quality.ORPHAN_RATINGS_SQL,
        "catalog_issues": quality.CATALOG_ISSUES_SQL,
        "rmse_baseline": models.RMSE_BASELINE_SQL,
        "rmse_movie": models.RMSE_MOVIE_SQL,
        "rmse_movie_user": models.RMSE_MOVIE_USER_SQL,
        "sweep_movie_user": models.SWEEP_MOVIE_USER_SQL,
        "sweep_full": models.SWEEP_FULL_SQL,
        "sweep_full_uniform": models.SWEEP_FULL_UNIFORM_SQL,
        "best_lambda": models.BEST_LAMBDA_SQL,
        "rmse_reg_movie_user": models.RMSE_REG_MOVIE_USER_SQL,
        "rmse_full": models.RMSE_FULL_SQL,
        "model_comparison": models.MODEL_COMPARISON_SQL,
        "distinct_counts": exploration.DISTINCT_COUNTS_SQL,
        "distinct_ratings": exploration.DISTINCT_RATINGS_SQL,
        "rating_distribution": exploration.RATING_DISTRIBUTION_SQL,
        "preview_train": exploration.PREVIEW_TRAIN_SQL,
        "preview_exploded": exploration.PREVIEW_EXPLODED_SQL,
        "column_summary": exploration.COLUMN_SUMMARY_SQL,
        "movie_popularity": exploration.MOVIE_POPULARITY_SQL,
        "top_movies": exploration.TOP_MOVIES_SQL,
        "genre_counts": exploration.GENRE_COUNTS_SQL,
        "movie_activity": exploration.MOVIE_ACTIVITY_SQL,
        "user_activity": exploration.USER_ACTIVITY_SQL,
        "predict_full": models.PREDICT_FULL_SQL,
        "pair_predictions": models.PAIR_PREDICTIONS_SQL,
        "final_predictions": models.FINAL_PREDICTIONS_SQL,
        "rmse_pair_collapsed": models.RMSE_PAIR_COLLAPSED_SQL,
        "final_prediction_summary": models.FINAL_PREDICTION_SUMMARY_SQL,
        "score_request_predictions": models.SCORE_REQUEST_PREDICTIONS_SQL,
        "movie_user_lift": models.MOVIE_USER_LIFT_SQL,
        "enrich_ratings": exploration.ENRICH_RATINGS_SQL,
        "release_year": exploration.RELEASE_YEAR_SQL,
        "explode_genres": exploration.EXPLODE_GENRES_SQL,
        "rating_quartile_breaks": dataset.RATING_QUARTILE_BREAKS_SQL,
        "stratified_holdout": dataset.STRATIFIED_HOLDOUT_SQL,
        "holdout_strata": dataset.HOLDOUT_STRATA_SQL,
        "sweep_cross_validated": validation.SWEEP_CROSS_VALIDATED_SQL,
        "backtest_by_year": validation.BACKTEST_BY_YEAR_SQL,
        "recommend_movies": service.RECOMMEND_MOVIES_SQL,
        "refresh_model": service.REFRESH_MODEL_SQL,
        "warm_validation": dataset.WARM_VALIDATION_SQL,
        "cold_start_rows": dataset.COLD_START_ROWS_SQL,
        "train_validation_split": dataset.TRAIN_VALIDATION_SPLIT_SQL,
        "unlabelled_validation": dataset.UNLABELLED_VALIDATION_SQL,
        "observation_counts": dataset.OBSERVATION_COUNTS_SQL,
        "stream_ingest_ratings": delivery.INGEST_RATING_DELIVERY_SQL,
        "stream_movie_stats": streaming.MOVIE_STATS_SQL,
        "stream_latest_ratings": quality.LATEST_RATINGS_SQL,
        "windowed_daily_ratings": streaming.DAILY_RATINGS_SQL,
        "stream_score_requests": models.SCORE_REQUEST_PREDICTIONS_SQL,
    }
