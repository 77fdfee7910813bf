-- with: floods
SELECT issued, code, region_id FROM resolved
