-- from: oof_scorecard
-- The leaderboard the champion is chosen from: rank 1 is the champion, the baseline has rank 0.
SELECT CAST(CASE WHEN model = 'dummy' THEN 0
                 ELSE row_number() OVER (PARTITION BY model = 'dummy'
                                         ORDER BY oof_pr_auc DESC, top10_lift DESC, f1 DESC,
                                                  fold_pr_auc_std ASC, model ASC) END AS INTEGER)
           AS selection_rank,
       model, CASE WHEN model = 'dummy' THEN 'baseline' ELSE 'candidate' END AS role,
       oof_pr_auc, oof_roc_auc, f1_threshold, precision_at_f1, recall_at_f1, f1,
       top10_precision, top10_recall, top10_lift, fold_pr_auc_mean, fold_pr_auc_std
FROM oof_scorecard
