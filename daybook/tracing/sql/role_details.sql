-- uses: detail_roles
SELECT * FROM detail_roles WHERE is_planned OR is_completed
