-- The accepted ISO forms. The groups capture the date, the hour and minute, the second and the fraction.
SELECT '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})'
       || '(?:[T ]((?:[01][0-9]|2[0-3]):[0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]+))?)?'
       || '(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?$' AS pattern
