-- uses: first_participant AS report_roster, report_items
SELECT * FROM report_items
