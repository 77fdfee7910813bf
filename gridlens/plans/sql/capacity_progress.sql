-- with: progress
SELECT * FROM progress
