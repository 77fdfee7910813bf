-- with: generation
SELECT * FROM generation
