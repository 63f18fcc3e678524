, @@snapshot_grid@@
SELECT snapshot_index, T0 FROM snapshots
