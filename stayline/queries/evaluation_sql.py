"""DuckDB SQL reference implementations of the ``evaluation`` queries."""

PARSED_REPLIES = """
    SELECT *, CASE WHEN regexp_full_match(opening, '[0-9]{1,9}') THEN try_cast(opening AS INT) END AS predicted
    FROM (SELECT *, trim(split_part(prediction, ' - ', 1), ' ') AS opening FROM model_replies)"""

CONFUSION_COUNTS = """
    count(*) FILTER (WHERE is_churn = 0 AND predicted = 0) AS tn,
    count(*) FILTER (WHERE is_churn = 0 AND predicted = 1) AS fp,
    count(*) FILTER (WHERE is_churn = 1 AND predicted = 0) AS fn,
    count(*) FILTER (WHERE is_churn = 1 AND predicted = 1) AS tp"""

_VALID_PREDICTIONS = (
    f"SELECT * FROM ({PARSED_REPLIES}) WHERE predicted IN (0, 1) AND is_churn IN (0, 1)"
)

_CLASS_METRICS = f"""
    SELECT *, coalesce(hits / nullif(claims, 0), 0) AS precision, coalesce(hits / nullif(support, 0), 0) AS recall,
        2 * hits / (claims + support) AS f1
    FROM (
        SELECT model_name, class, count(*) FILTER (WHERE predicted = class AND is_churn = class) AS hits,
            count(*) FILTER (WHERE predicted = class) AS claims, count(*) FILTER (WHERE is_churn = class) AS support
        FROM (SELECT *, unnest([0, 1]) AS class FROM ({_VALID_PREDICTIONS})) GROUP BY ALL)
    WHERE claims + support > 0"""

_THRESHOLDS = """
    SELECT *, (sum(churners) OVER downwards)::BIGINT AS tp, (sum(stayers) OVER downwards)::BIGINT AS fp,
        nullif(sum(churners) OVER model, 0) AS all_churners, nullif(sum(stayers) OVER model, 0) AS all_stayers
    FROM (
        SELECT model_name, score AS threshold, sum(is_churn) AS churners, sum(1 - is_churn) AS stayers
        FROM model_replies WHERE isfinite(score) AND is_churn IN (0, 1) GROUP BY ALL)
    WINDOW model AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY threshold DESC)"""

PREDICTIONS_VIEW = f"""
    SELECT msno AS membership_number, model_name, scored_at, predicted AS is_churn FROM ({PARSED_REPLIES})"""

CLASSIFICATION_METRICS = f"""
    SELECT model_name, tn, fp, fn, tp, accuracy, macro_precision, macro_recall, macro_f1,
        (accuracy - chance) / nullif(1 - chance, 0) AS kappa
    FROM (SELECT model_name, {CONFUSION_COUNTS} FROM ({_VALID_PREDICTIONS}) GROUP BY ALL)
    JOIN (
        SELECT model_name, sum(hits) / sum(support) AS accuracy, avg(precision) AS macro_precision,
            avg(recall) AS macro_recall, avg(f1) AS macro_f1,
            sum(claims * support) / (sum(support) * sum(support)) AS chance
        FROM ({_CLASS_METRICS}) GROUP BY ALL) USING (model_name)"""

CLASS_REPORT = f"""
    WITH class AS ({_CLASS_METRICS})
    SELECT model_name, class::VARCHAR AS label, precision, recall, f1, support FROM class
    UNION ALL
    SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM class GROUP BY 1
    UNION ALL
    SELECT model_name, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
        sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM class GROUP BY 1"""

CONFUSION_MATRIX = f"""
    SELECT model_name, actual, guess AS predicted,
        count(*) FILTER (WHERE is_churn = actual AND cell.predicted = guess) AS row_count,
        100 * row_count / nullif(count(*) FILTER (WHERE is_churn = actual), 0) AS percent_of_actual
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS guess FROM ({_VALID_PREDICTIONS})) cell
    GROUP BY 1, 2, 3"""

ROC_CURVE = f"""
    SELECT model_name, threshold, tp, fp, tp / all_churners AS tpr, fp / all_stayers AS fpr,
        sum(churners * (all_stayers - fp + stayers / 2)) OVER (PARTITION BY model_name) / all_churners / all_stayers
            AS auc
    FROM ({_THRESHOLDS})"""

PRECISION_RECALL_CURVE = f"""
    SELECT model_name, threshold, tp + fp AS flagged, tp / (tp + fp) AS precision, tp / all_churners AS recall,
        sum(tp / (tp + fp) * churners / all_churners) OVER (PARTITION BY model_name) AS average_precision
    FROM ({_THRESHOLDS})"""
