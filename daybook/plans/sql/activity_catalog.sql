-- uses: tidy_catalog, display_names
SELECT source, activityId, name, display_name FROM tidy_catalog LEFT JOIN display_names USING (name)
