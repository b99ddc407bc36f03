SELECT * RENAME (place AS "position") FROM fetched_attributes
