-- Each column whose name ends in _at, read as a UTC time.
CASE WHEN regexp_full_match(
        COLUMNS('_at$'),
        '\s*\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\s*')
    THEN timezone('UTC', TRY_CAST(
        regexp_replace(regexp_extract(COLUMNS('_at$'), '\S.*\S'), '(:\d\d:[\d.]+)$', '\1Z')
        AS TIMESTAMPTZ))
END
