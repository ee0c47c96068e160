-- uses: join_catalog_changelog
SELECT * EXCLUDE (cause, seq) FROM join_catalog_changelog
