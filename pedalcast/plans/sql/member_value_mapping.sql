SELECT member_text, any_value(rider_class) AS rider_class, count(*)::BIGINT AS lines
FROM lines WHERE hour IS NOT NULL GROUP BY member_text
