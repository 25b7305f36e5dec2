-- Bookings with the guest's name regardless of case and spacing.
SELECT *, nullif(trim(regexp_replace(lower(guest_name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS guest_key
FROM bookings
