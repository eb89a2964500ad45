regexp_replace($value, '\A[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+\z', '', 'g')
