-- with: calibrated
SELECT * FROM calibrated
