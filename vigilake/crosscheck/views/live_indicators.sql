-- Undeleted attributes that have a value, with that value trimmed and lower-cased.
SELECT *, lower(trim(attribute_value, ' ')) AS indicator
FROM intel_attributes
WHERE attribute_deleted IS NOT TRUE AND trim(attribute_value, ' ') != ''
