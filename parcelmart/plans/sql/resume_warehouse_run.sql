-- A resumed run reports the same rows as an uninterrupted one.
SELECT * FROM {{run_warehouse}}
