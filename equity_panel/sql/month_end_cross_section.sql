-- with: cross_section
SELECT * FROM cross_section
