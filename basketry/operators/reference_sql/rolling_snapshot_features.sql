, @@snapshot_grid@@,
obs_dates AS (SELECT T0 FROM snapshots),
@@features_at@@
SELECT * FROM feat
